"""Fill-in-the-middle (FIM) examples (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022).

Each text is split at two unit boundaries, and the middle is moved to the end. Units are counted
first, then each row gets its own regex, `(unit{a}+)(unit{b-a}+)(.*)`, whose single match captures the
prefix, middle and suffix. The quantifiers are possessive, so matching is a simple loop with no
backtracking or recursion, regardless of the number of units. The transform needs no shuffle and no
Python UDFs.

Edge cases: a null text is treated as empty. Empty texts stay plain, as do texts containing a sentinel,
which could not be restored. Split points and layout depend only on the seed, ID and unit count, so
duplicate rows give identical output; a null ID is hashed as an empty string. The two split points may
coincide, leaving the middle empty. Texts are not truncated, and empty input gives empty output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from starfit.llm.tables import pack_rows, text_or_empty

# Unit patterns. Each is a Java regex with no capturing groups whose matches are non-empty and cover any text.
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
WORD_PATTERN = r"\s*+\S++|\s++"
CHARACTER_PATTERN = r"(?s:.)"

PLAIN_LAYOUT = "plain"

# Part order for each FIM layout.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


class Sentinels(NamedTuple):
    """Sentinel tokens marking the start of each part."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


PARTS = Sentinels._fields


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. `percent` of documents are transformed, and `spm_percent` of those use the suffix-first layout."""

    unit: str = LINE_PATTERN
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        has_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            left.endswith(right[:n])
            for left, right in pairs
            for n in range(1, len(right))
        ):
            raise ValueError(
                f"{self.sentinels} can overlap, so a rearranged text could be read in two ways"
            )

    def rearrange(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with the FIM example in `text`, plus `form` and `n_units`, overwriting any such columns."""
        return self._rearranged(docs, ["doc_id"])

    def rearrange_in_pieces(self, docs: DataFrame, max_units: int) -> DataFrame:
        """Like `rearrange`, but emit one row per chunk of up to `max_units` units, with a zero-based `piece` index.

        A model learns nothing from an example whose middle is a full context window away from its prefix.
        Each chunk gets its own split points and layout, so a sentinel leaves only the chunk containing it plain.
        Concatenating the restored chunks in order reproduces the text; an empty text yields a single chunk.
        """
        if max_units < 1:
            raise ValueError("a piece needs at least one unit")
        chunks = regexp_extract_all(
            text_or_empty(), lit(f"(?:{self.unit}){{1,{max_units}}}+|\\A\\z"), 0
        )
        chunked = docs.drop("piece").withColumn("text", chunks)
        chunked = chunked.selectExpr(
            "* EXCEPT (text)", "posexplode(text) AS (piece, text)"
        )
        return self._rearranged(chunked, ["doc_id", "piece"])

    def part(self, name: str, text: str = "text", form: str = "form") -> Column:
        """Extract the 'prefix', 'middle' or 'suffix' of an example using its sentinels. Null for plain examples."""

        def extract_part(part_order: tuple[str, ...]) -> Column:
            remainder = substring_index(text, getattr(self.sentinels, name), -1)
            next_parts = part_order[part_order.index(name) + 1 :]
            return (
                substring_index(remainder, getattr(self.sentinels, next_parts[0]), 1)
                if next_parts
                else remainder
            )

        return coalesce(
            *[
                when(col(form) == layout, extract_part(part_order))
                for layout, part_order in LAYOUTS.items()
            ]
        )

    def restored(self, text: str = "text", form: str = "form") -> Column:
        """Reconstruct the original text of an example."""
        concatenated = concat(*[self.part(name, text, form) for name in PARTS])
        return when(col(form) == PLAIN_LAYOUT, col(text)).otherwise(concatenated)

    def _rearranged(self, docs: DataFrame, id_cols: list[str]) -> DataFrame:
        id_strings = [coalesce(col(name).cast("string"), lit("")) for name in id_cols]
        hash_key = concat_ws(":", lit(str(self.seed)), *id_strings)
        rows = pack_rows(docs, text=text_or_empty(), digest=sha2(hash_key, 256))
        *split_hashes, sample_hash, layout_hash = (
            conv(substring("digest", pos, 8), 16, 10).cast("long")
            for pos in (1, 9, 17, 25)
        )

        is_plain = (col("text") == "") | (sample_hash % 100 >= self.percent)
        for sentinel in self.sentinels:
            is_plain |= col("text").contains(sentinel)
        form = (
            when(is_plain, PLAIN_LAYOUT)
            .when(layout_hash % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        rows = rows.withColumns(
            {"n_units": regexp_count("text", lit(self.unit)).cast("long"), "form": form}
        )

        split_points = [
            split_hash % (col("n_units") + 1) for split_hash in split_hashes
        ]
        start = least(*split_points)
        end = greatest(*split_points)
        pattern = concat(
            lit(r"\A"),
            self._group_of(start),
            self._group_of(end - start),
            lit(r"((?s:.*+))"),
        )
        replacement = coalesce(
            *[when(col("form") == name, self._replacement(name)) for name in LAYOUTS]
        )
        example = when(col("form") == PLAIN_LAYOUT, col("text")).otherwise(
            regexp_replace("text", pattern, replacement)
        )

        new_cols = {"text": example, "form": col("form"), "n_units": col("n_units")}
        passthrough_cols = [
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_cols
        ]
        return rows.select(
            *passthrough_cols,
            *[column.alias(name) for name, column in new_cols.items()],
        )

    def _group_of(self, n_units: Column) -> Column:
        return concat(lit(f"((?:{self.unit}){{"), n_units.cast("string"), lit("}+)"))

    def _replacement(self, form: str) -> str:
        escaped = {
            name: re.sub(r"[\\$]", r"\\\g<0>", sentinel)
            for name, sentinel in self.sentinels._asdict().items()
        }
        return "".join(
            f"{escaped[name]}${PARTS.index(name) + 1}" for name in LAYOUTS[form]
        )
