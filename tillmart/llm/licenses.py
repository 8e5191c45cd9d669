"""Detect license texts and notices at any position in a document.

Documents and templates are split into three-word shingles. MinHash bands over a document's sliding
windows retrieve candidate templates with a similar window. Each candidate is then verified by its
exact containment in the text around that window. This takes a single pass over the texts using
built-in Spark functions. Only verified spans are shuffled, to be split into individual matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.llm.frames import select_id_and_text
from tillmart.llm.license_templates import COMMON_LICENSES

# Bounds the size of the broadcast template index, which has at most a few rows per character.
MAX_TEMPLATE_CHARS = 1_000_000

_SHINGLE_WORDS = 3

# ``version`` is a hash of the text, which distinguishes texts that share a ``doc_id``.
_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class _WindowScale:
    """Window ``width`` and ``rows`` per band for templates of ``least`` or more shingles."""

    width: int
    rows: int
    least: int

    @property
    def stride(self) -> int:
        return self.width // 2

    def bands_needed(
        self, n_shingles: int, containment: float, max_miss_rate: float
    ) -> int:
        """Return the number of bands that keeps the false negative rate under ``max_miss_rate``.

        Assumes the worst case: an occurrence has just enough shingles, spread evenly over as many
        disjoint windows as it can overlap. Each band of each window is one chance of a collision.
        """
        n_windows = math.ceil((n_shingles + self.stride - 1) / self.width)
        overlap = math.ceil(containment * n_shingles) / n_windows
        similarity = overlap / (self.width + min(n_shingles, self.width) - overlap)
        return math.ceil(
            math.log(max_miss_rate) / (n_windows * math.log1p(-(similarity**self.rows)))
        )


# Two scales are needed: a one-line notice has low similarity to a wide window, while narrow windows
# of a long template would often match ordinary prose.
_WINDOW_SCALES = (
    _WindowScale(width=4, rows=1, least=1),
    _WindowScale(width=16, rows=2, least=24),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_LICENSES,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` with its alphabetically sorted ``licenses`` and ``matches``.

    ``templates`` are (license, text) pairs, each text at least three words long. A match is a span
    with at least ``min_containment`` of a template's shingles, ignoring case, punctuation and line
    breaks. Its fields are ``license``, ``containment``, ``first_word`` and ``last_word`` (both
    zero-based). Each occurrence of a template is a separate match. Where matches overlap, only the
    best is kept, which distinguishes similar licenses. An occurrence with substituted words is
    missed with probability under ``max_miss_rate``.

    Null and empty texts have no licenses. Rows with the same id, including null, are aggregated.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all."
        )
    templates_df = _build_templates_df(docs.sparkSession, templates)
    band_counts = [0] * len(_WINDOW_SCALES)
    for scale, n_shingles in templates_df.select(
        "scale", F.array_size("shingles")
    ).collect():
        if scale is None:
            raise ValueError(f"A template has fewer than {_SHINGLE_WORDS} words.")
        n_bands = _WINDOW_SCALES[scale].bands_needed(
            n_shingles, min_containment, max_miss_rate
        )
        band_counts[scale] = max(band_counts[scale], n_bands)

    # Index templates with stride 1 so that any document window aligns with one of their windows.
    index = (
        _band_keys(templates_df, F.lit(1), band_counts)
        .select("key", "template")
        .distinct()
    )
    scales = F.lit([scale for scale, count in enumerate(band_counts) if count])
    texts = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))
    texts = _with_shingles(texts).withColumn("scale", F.explode(scales))
    keys = _band_keys(
        texts,
        _value_for_scale([F.lit(scale.stride) for scale in _WINDOW_SCALES]),
        band_counts,
    )
    template_sets = templates_df.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    candidates = keys.join(F.broadcast(index), "key").join(
        F.broadcast(template_sets), "template"
    )

    hits = _find_shingle_hits(
        _verify_candidates(candidates, min_containment), templates_df
    )
    best_matches = _resolve_overlapping_matches(
        _merge_runs_into_matches(hits, min_containment)
    )
    all_docs = docs.select(F.col("doc_id").cast("bigint")).unionByName(
        best_matches, True
    )
    doc_matches = all_docs.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("match")).alias("matches")
    )
    return doc_matches.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each ``template`` with its ``license``, ``shingles`` and widest usable ``scale``."""
    names, texts = (F.lit(list(column)) for column in zip(*templates, strict=True))
    index = F.col("id").cast("int")
    df = spark.range(len(templates), numPartitions=1).select(
        index.alias("template"),
        names[index].alias("license"),
        texts[index].alias("text"),
    )
    usable_scales = (
        F.when(F.size("shingles") >= s.least, i) for i, s in enumerate(_WINDOW_SCALES)
    )
    return _with_shingles(df).withColumn("scale", F.greatest(*usable_scales))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``: its shingle hashes in order, or null if it has none."""
    words = F.col("words")
    n_shingles = F.array_size(words) - _SHINGLE_WORDS + 1
    hashes = F.transform(
        F.sequence(F.lit(0), n_shingles - 1),
        lambda start: F.xxhash64(
            *(F.get(words, start + k) for k in range(_SHINGLE_WORDS))
        ),
    )
    return (
        texts.withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
        )
        .withColumn("shingles", F.when(n_shingles > 0, hashes))
        .drop("text", "words")
    )


def _value_for_scale(values: Sequence[Column]) -> Column:
    """Select the element of ``values`` indexed by each row's ``scale``."""
    result = values[0]
    for scale_index, value in enumerate(values[1:], 1):
        result = F.when(F.col("scale") == scale_index, value).otherwise(result)
    return result


def _band_keys(
    texts: DataFrame, stride: Column, band_counts: Sequence[int]
) -> DataFrame:
    """Return one LSH ``key`` per window and band, with the window's zero-based ``start``."""
    last_index = F.array_size("shingles") - 1
    width = _value_for_scale([F.lit(scale.width) for scale in _WINDOW_SCALES])
    starts = F.sequence(
        F.lit(0), F.greatest(last_index - width + stride, F.lit(0)), stride
    )
    # Pad windows that run past the end with the last shingle, which does not affect the MinHash.
    window_hashes = {
        f"member_{k}": F.hash(
            F.get("shingles", F.least(F.col("start") + k, last_index))
        )
        for k in range(max(scale.width for scale in _WINDOW_SCALES))
    }

    def build_seeds(scale_index: int) -> Column:
        salts = (
            F.hash(F.lit(scale_index), F.lit(band))
            for band in range(band_counts[scale_index])
        )
        return F.array(*salts).cast("array<int>")

    def build_key(scale: _WindowScale) -> Column:
        hashes = [F.col(name) for name in list(window_hashes)[: scale.width]]
        salts = [
            F.col("seed").bitwiseXOR(F.hash(F.lit(row))) for row in range(scale.rows)
        ]
        min_hashes = (
            F.least(*(F.hash(value.bitwiseXOR(salt)) for value in hashes))
            for salt in salts
        )
        return F.xxhash64("seed", *min_hashes)

    return (
        texts.withColumn("start", F.explode(F.when(last_index >= 0, starts)))
        .withColumns(window_hashes)
        .withColumn(
            "seed",
            F.explode(
                _value_for_scale([build_seeds(n) for n in range(len(_WINDOW_SCALES))])
            ),
        )
        .withColumn(
            "key", _value_for_scale([build_key(scale) for scale in _WINDOW_SCALES])
        )
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Return the shingle spans (``stretch``, from ``origin``) that meet ``min_containment``."""
    # This margin covers any occurrence that overlaps the window, even with some words inserted.
    margin = F.ceil(F.size("wanted") / min_containment).cast("int")
    width = _value_for_scale([F.lit(scale.width) for scale in _WINDOW_SCALES])
    return (
        candidates.withColumn("origin", F.greatest(F.col("start") - margin, F.lit(0)))
        .withColumns({"size": F.size("wanted"), "extent": 2 * margin + width})
        .withColumn(
            "stretch", F.slice("shingles", F.col("origin") + 1, F.col("extent"))
        )
        .filter(
            F.size(F.array_intersect("stretch", "wanted")) / F.col("size")
            >= min_containment
        )
        .select(
            *_TEXT_KEY, "template", "license", "size", "extent", "origin", "stretch"
        )
        .distinct()
    )


def _find_shingle_hits(spans: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each matching ``shingle`` with its ``word`` index and template position range."""
    positions = templates_df.select(
        "template", F.posexplode("shingles").alias("place", "shingle")
    )
    positions = positions.groupBy("template", "shingle").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    return (
        spans.select("*", F.posexplode("stretch").alias("offset", "shingle"))
        .withColumn("word", (F.col("origin") + F.col("offset")).cast("bigint"))
        .drop("origin", "offset", "stretch")
        .join(F.broadcast(positions), ["template", "shingle"])
        .distinct()
    )


def _group_hits_into_runs(hits: DataFrame) -> DataFrame:
    """Group nearby hits into regions, and split each into ``runs`` that follow template order."""
    window = Window.partitionBy(*_TEXT_KEY, "template").orderBy("word")
    start_flags = {
        "region": F.col("word") - F.lag("word").over(window) >= F.col("extent"),
        "run": F.col("latest") <= F.lag("earliest").over(window),
    }
    numbered = hits.withColumns(start_flags).withColumns(
        {n: F.count_if(n).over(window) for n in start_flags}
    )
    region_key = [*_TEXT_KEY, "template", "license", "size", "region"]
    sorted_hits = F.sort_array(F.collect_list(F.struct("word", "shingle")))
    runs = numbered.groupBy(*region_key, "run").agg(sorted_hits.alias("hits"))
    return runs.groupBy(*region_key).agg(
        F.sort_array(F.collect_list("hits")).alias("runs")
    )


def _merge_runs_into_matches(hits: DataFrame, min_containment: float) -> DataFrame:
    """Return one ``match`` per occurrence of a template in a text.

    Consecutive runs are merged into one occurrence, which handles reordered clauses. They stay
    separate if one meets ``min_containment`` on its own and the other mostly repeats its shingles.
    """

    def count_shingles(occurrence: Column) -> Column:
        return F.size(F.array_distinct(occurrence["shingle"]))

    def meets_threshold(occurrence: Column) -> Column:
        return count_shingles(occurrence) / F.col("size") >= min_containment

    def merge_run(acc: Column, run: Column) -> Column:
        last = F.element_at(acc, -1)
        preceding = F.slice(acc, 1, F.size(acc) - 1)
        overlap = F.size(F.array_intersect(last["shingle"], run["shingle"]))
        is_separate = (meets_threshold(last) | meets_threshold(run)) & (
            2 * overlap > F.least(count_shingles(last), count_shingles(run))
        )
        merged = F.concat(preceding, F.array(F.concat(last, run)))
        return F.when(is_separate, F.concat(acc, F.array(run))).otherwise(merged)

    occurrences = F.aggregate(
        F.slice("runs", 2, F.size("runs")), F.slice("runs", 1, 1), merge_run
    )
    occurrence = F.col("copy")
    match = F.struct(
        # Matched minus missing shingles, so a longer template wins if its extra text is present.
        (2 * count_shingles(occurrence) - F.col("size")).alias("merit"),
        F.array_min(occurrence["word"]).alias("first_word"),
        (F.array_max(occurrence["word"]) + _SHINGLE_WORDS - 1).alias("last_word"),
        "license",
        (count_shingles(occurrence) / F.col("size")).alias("containment"),
    )
    matched = (
        _group_hits_into_runs(hits)
        .withColumn("copy", F.explode(occurrences))
        .filter(meets_threshold(occurrence))
    )
    return matched.select(*_TEXT_KEY, match.alias("match"))


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Return each non-dominated ``match`` and its ``doc_id``, comparing within overlap groups."""
    window = Window.partitionBy(*_TEXT_KEY).orderBy("match.first_word")
    prev_max_end = F.max("match.last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_groups = (
        matches.withColumn("opens", F.col("match.first_word") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(window))
        .groupBy(*_TEXT_KEY, "chain")
        .agg(F.collect_list("match").alias("found"))
    )
    return overlap_groups.select(
        "doc_id", F.explode(_non_dominated_matches(F.col("found"))).alias("match")
    )


def _non_dominated_matches(matches: Column) -> Column:
    """Return the matches that no higher-scoring match overlaps, sorted by position."""

    def is_dominated(match: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (other["merit"] > match["merit"])
            & (other["first_word"] <= match["last_word"])
            & (match["first_word"] <= other["last_word"]),
        )

    best_matches = F.filter(matches, lambda match: ~is_dominated(match))
    return F.array_sort(
        F.transform(best_matches, lambda match: match.dropFields("merit"))
    )
