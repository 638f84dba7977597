"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

Text is lowercased, and each run of non-letters is collapsed to one space. A text's profile is its
most frequent character 1-, 2- and 3-grams in rank order, with ties broken by n-gram length and then
by code point. The out-of-place distance to a language is the sum of each n-gram's rank difference from
that language's profile; a missing n-gram is penalised by the full profile size.

Junk and unknown-language text in a known script still have a nearest language, but score far below its
genuine texts. Filter thresholds are therefore derived from labelled texts of that language and similar length.

Edge cases: every row is used independently for training and prediction, including duplicates. Rows with
a null `lang` are excluded from training. A text that is null or has no letters is `und` with score 0, as
is every text if the model is empty. Ties between languages are broken alphabetically. Texts are not
truncated, and no other column affects a prediction.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from starfit.llm.arrays import rebatch_by_bytes, concat_ranges, find_run_offsets
from starfit.llm.tables import pack_rows, text_or_empty
from starfit.operators.lookup import Lookup, join_lookups
from starfit.sources.scratch import checkpoint, checkpoint_columnar

UNDETERMINED = "und"
PROFILE_SIZE = 400

# Text in a known language scores far above this; text in a script that no profile covers scores 0.
MIN_SCORE = 0.05

# A score is rejected if it is below both this fraction of the median and Tukey's lower fence.
MEDIAN_SCORE_RATIO = 0.7

# Profile-length buckets with fewer labelled texts fall back to the language-level threshold.
_MIN_TEXTS_PER_CLASS = 20

_SPACE = ord(" ")
_BITS_PER_CHARACTER = 21
_CHARACTERS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles. `table` maps each `gram` to `places`, its rank in every language profile that contains it."""

    table: Lookup
    size: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` to `docs`. The score is 1 for an identical profile and 0 for no overlap.

        Existing columns with these names are overwritten.
        """
        rows = docs.drop("lang_pred", "score").select(struct("*"), text_or_empty())
        return self._nearest(rows).select("row.*", "lang_pred", "score")

    def keep_identified(
        self, docs: DataFrame, median_ratio: float = MEDIAN_SCORE_RATIO
    ) -> DataFrame:
        """Filter `docs` to rows in a known language. If the model is empty, keep all rows that contain a letter.

        Score thresholds are computed from the rows whose `lang` matches the prediction. For a language
        with no such rows, only `MIN_SCORE` applies.
        """
        if not self.table.n_rows:
            return docs.where(col("text").rlike(r"\p{L}"))
        text_hash = expr(
            "struct(xxhash64(text) AS hash, coalesce(crc32(text), 0) AS checksum)"
        )
        label = col("lang") if "lang" in docs.columns else lit(None).cast("string")
        scored = self._nearest(
            docs.select(
                struct(text_hash.alias("key"), label.alias("lang")), text_or_empty()
            )
        )
        length_bucket = (
            f"int(ceil(log2({self.size} / greatest(n_grams, 1)))) AS length_class"
        )
        scored, _ = checkpoint(
            scored.selectExpr("row.*", "lang_pred", "score", length_bucket)
        )

        with_thresholds = join_lookups(
            scored,
            *_compute_score_thresholds(scored.where("lang = lang_pred"), median_ratio),
        )
        rejected = with_thresholds.where(
            f"score < greatest(coalesce(class_floor, language_floor), {MIN_SCORE})"
        )
        rejected = Lookup(rejected.select("key").distinct(), ["key"])
        return join_lookups(
            pack_rows(docs, key=text_hash), rejected, how="left_anti", like=scored
        ).select("row.*")

    def _nearest(self, rows: DataFrame) -> DataFrame:
        """Map (passthrough struct, text) rows to `row`, `lang_pred`, `score` and the profile length `n_grams`."""
        rows = rows.toDF("row", "text")
        predictions = (
            self._nearest_in_tasks(rows)
            if self.table.fits_broadcast
            else self._nearest_by_join(rows)
        )
        return predictions.select(
            "row",
            coalesce("nearest.lang", lit(UNDETERMINED)).alias("lang_pred"),
            coalesce("nearest.score", lit(0.0)).alias("score"),
            "nearest.n_grams",
        )

    def _nearest_in_tasks(self, rows: DataFrame) -> DataFrame:
        gram_ranks = (
            self.table.table.select("gram", inline("places")).toArrow().sort_by("gram")
        )
        predict = partial(
            _match,
            places=rows.sparkSession.sparkContext.broadcast(gram_ranks),
            size=self.size,
        )
        predict_udf = arrow_udf(
            lambda texts: predict(texts),
            "struct<lang: string, score: double, n_grams: int>",
        )
        return rows.select("row", predict_udf("text").alias("nearest"))

    def _nearest_by_join(self, rows: DataFrame) -> DataFrame:
        """Join-based equivalent of `_nearest_in_tasks`, for profile tables too large to broadcast."""
        size = self.size
        profile_udf = arrow_udf(
            lambda texts: pa.array(
                _iter_text_profiles(texts, size), pa.list_(pa.int64())
            ),
            "array<bigint>",
        )
        rows = rows.select(
            "row",
            monotonically_increasing_id().alias("row_no"),
            profile_udf("text").alias("grams"),
        )
        rows, _ = checkpoint_columnar(rows)
        matched_grams = join_lookups(
            rows.select("row_no", posexplode("grams").alias("own_rank", "gram")),
            self.table,
            how="inner",
        )
        matched_grams = matched_grams.select("row_no", "own_rank", inline("places"))
        similarities = matched_grams.groupBy("row_no", "lang").agg(
            expr(f"sum({size} - abs(rank - own_rank)) AS saved")
        )
        best_matches = similarities.groupBy("row_no").agg(
            expr("min_by(struct(lang, saved), struct(-saved, lang)) AS best")
        )
        fallback_lang = self.table.table.selectExpr(
            "min(array_min(places.lang))"
        ).first()[0]
        lang = when(F.size("grams") > 0, coalesce("best.lang", lit(fallback_lang)))
        score = try_divide("best.saved", F.size("grams") * size)
        prediction = struct(
            lang.alias("lang"), score.alias("score"), F.size("grams").alias("n_grams")
        )
        return rows.join(best_matches, "row_no", "left").select(
            "row", prediction.alias("nearest")
        )


def fit_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each `lang` from its top `size` n-grams, ranked by total count across its texts."""
    labelled = docs.select("lang", text_or_empty()).where("lang IS NOT NULL")
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_grams = counts.withColumn("place", rank).where(col("place") <= size)
    gram_ranks = top_grams.groupBy("gram").agg(
        expr("collect_list(struct(lang, place - 1 AS rank)) AS places")
    )
    return LanguageProfiles(Lookup(gram_ranks, ["gram"], ["places"]).stored(), size)


def _compute_score_thresholds(labelled: DataFrame, median_ratio: float) -> list[Lookup]:
    """Compute minimum scores per (language, length bucket) and per language from a histogram of rounded scores."""
    histogram, _ = checkpoint(
        labelled.groupBy(
            "lang_pred", "length_class", F.round("score", 3).alias("score")
        ).count()
    )
    q1, median, q3 = (
        percentile("score", quartile / 4, col("count")) for quartile in (1, 2, 3)
    )
    threshold = least(median_ratio * median, q1 - 1.5 * (q3 - q1))
    bucket_threshold = when(F.sum("count") >= _MIN_TEXTS_PER_CLASS, threshold)
    levels = {
        "class_floor": (["lang_pred", "length_class"], bucket_threshold),
        "language_floor": (["lang_pred"], threshold),
    }
    return [
        Lookup(histogram.groupBy(keys).agg(agg_expr.alias(name)), keys, [name])
        for name, (keys, agg_expr) in levels.items()
    ]


class _NgramCounter:
    """Count n-grams encoded as bit-packed code points. Character normalisation is cached on first use."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order, and their counts."""
        code_points = self._fold(f" {text} ")
        code_points = code_points[
            np.append(True, (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE))
        ]
        grams, counts = self._count_from(code_points)
        for start in range(
            _CHARACTERS_PER_CHUNK, len(code_points), _CHARACTERS_PER_CHUNK
        ):
            chunk_grams, chunk_counts = self._count_from(code_points[start:])
            grams, inverse = np.unique(
                np.append(grams, chunk_grams), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(
                np.int64
            )
        return grams, counts

    @staticmethod
    def _count_from(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unigrams = code_points[: _CHARACTERS_PER_CHUNK + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
        trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
        grams = np.concatenate(
            [
                np.sort(ngrams[:_CHARACTERS_PER_CHUNK])
                for ngrams in (unigrams, bigrams, trigrams)
            ]
        )
        grams = grams[np.searchsorted(grams, _SPACE, "right") :]
        offsets = find_run_offsets(grams)
        return grams[offsets[:-1]], np.diff(offsets)

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        normalised = self._folded.take(code_points)
        if normalised.all():
            return normalised
        for code_point in np.unique(code_points[normalised == 0]):
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        return self._folded.take(code_points)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in rebatch_by_bytes(batches, "text"):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            grams, counts = map(np.concatenate, zip(*map(counter.count, texts)))
            by_gram = pa.table({"gram": grams, "n": counts}).group_by(
                "gram", use_threads=False
            )
            totals = by_gram.aggregate([("n", "sum")])
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "gram": totals["gram"],
                "n": totals["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def _iter_text_profiles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    counter = _NgramCounter()
    for text in map(pa.StringScalar.as_py, texts):
        grams, counts = counter.count(text if any(map(str.isalpha, text)) else "")
        yield grams[np.argsort(-counts, kind="stable")[:size]]


def _match(texts: pa.Array, places: Broadcast, size: int) -> pa.StructArray:
    grams = places.value["gram"].to_numpy()
    ranks = places.value["rank"].to_numpy()
    lang_names, lang_indices = np.unique(
        places.value["lang"].to_numpy(), return_inverse=True
    )

    def predict_language(profile: np.ndarray) -> tuple[str | None, float, int]:
        if not len(profile) or not len(lang_names):
            return None, 0.0, len(profile)
        match_starts = np.searchsorted(grams, profile)
        match_counts = np.searchsorted(grams, profile, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            ranks[match_indices] - np.repeat(np.arange(len(profile)), match_counts)
        )
        # Similarity is the maximum distance (no n-grams in common) minus the language's actual distance.
        similarities = np.bincount(
            lang_indices[match_indices], size - rank_diffs, len(lang_names)
        )
        return (
            lang_names[similarities.argmax()],
            similarities.max() / (size * len(profile)),
            len(profile),
        )

    result_type = pa.struct(
        {"lang": pa.string(), "score": pa.float64(), "n_grams": pa.int32()}
    )
    return pa.array(
        list(map(predict_language, _iter_text_profiles(texts, size))), result_type
    )
