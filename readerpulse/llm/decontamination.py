"""Benchmark contamination detection by winnowing (Schleimer, Wilkerson and Aiken, 2003), using DataFrame functions.

The fingerprint of a window of words is the minimum hash of its k-grams. Identical windows have the same fingerprint,
so a join on fingerprints finds every shared window while looking up only about a fifth of the corpus's k-grams.
Each candidate match is then extended to the full window and verified word for word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.columns import (
    ALNUM_TOKEN_PATTERN,
    one_based_sequence,
    let,
    plain_words,
    row_key,
    text_or_empty,
    join_annotations,
)
from readerpulse.operators.joins import lookup_join, prefilter
from readerpulse.storage.scratch import materialize, scratch_tables

# Pack a k-gram's hash and position into one long, so a window's minimum includes its position (leftmost on ties).
_POSITION_BITS = (1 << 11) - 1
# Long texts are processed in overlapping segments to bound row sizes and positions.
_SEGMENT_WORDS = 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of ``benchmark`` (item_id, text).

    Words are split on ASCII punctuation and whitespace, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``n_hit``, ``hit_spans``
    (zero-based word offsets, end exclusive), the sorted matching ``item_ids``, and ``contaminated``, which is true
    when at least one word, and at least ``min_hit_percent`` percent of all words, match.

    Null texts are treated as empty in both inputs. Each row is evaluated on its own text, even if its id is null or
    duplicated. Items with the same id count as one. An item with a null id can match but is omitted from ``item_ids``.
    """
    if not 0 < window_words < _SEGMENT_WORDS:
        raise ValueError(f"window_words must be from 1 to {_SEGMENT_WORDS - 1}")
    with scratch_tables() as store:
        windows = store(_build_benchmark_windows(benchmark, window_words), "windows")
        spans = [row.span for row in windows.select("span").distinct().collect()] or [
            window_words
        ]
        prefixes = windows.selectExpr(
            "slice(words, 1, span) AS words", "size(words) AS length"
        )
        winnowed_prefixes = winnow(prefixes, spans).where("span = size(words)")
        fingerprints = store(
            winnowed_prefixes.selectExpr(
                "fingerprint", "position AS lead", "length"
            ).distinct(),
            "fingerprints",
        )

        candidates = prefilter(
            winnow(_split_into_segments(docs, window_words), spans),
            fingerprints.select("fingerprint"),
            ["fingerprint"],
        )
        seeds = store(_with_context_words(candidates, window_words), "seeds")
        candidate_windows = _extend_matches(
            lookup_join(seeds, fingerprints, ["fingerprint"], spread_by=["row_key"])
        )
        window_lookup = windows.select(
            F.array_join("words", " ").alias("window"), "item_ids"
        )
        hits = lookup_join(
            candidate_windows, window_lookup, ["window"], spread_by=["row_key"]
        )
        annotations = materialize(_aggregate_hits_by_document(hits), "contamination")

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        n_words = F.regexp_count(text_or_empty(), F.lit(ALNUM_TOKEN_PATTERN)).cast(
            "long"
        )
        n_hit = F.coalesce(annotation["n_hit"], F.lit(0))
        array_columns = {
            name: F.coalesce(
                annotation[name], F.array().cast(annotations.schema[name].dataType)
            )
            for name in ("hit_spans", "item_ids")
        }
        contaminated = F.when(
            n_hit > 0, 100 * n_hit >= min_hit_percent * n_words
        ).otherwise(False)
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            **array_columns,
            "contaminated": contaminated,
        }

    return join_annotations(docs, annotations, build_output_columns, sparse=True)


def winnow(df: DataFrame, spans: list[int]) -> DataFrame:
    """Return one row per k-gram of ``words`` that has the minimum hash in some window of ``span`` words.

    Adds ``span``, the k-gram's ``fingerprint`` and its zero-based ``position``.
    """

    def build_kgrams(hashes: Column, span: int) -> Column:
        k = max(min(span, 4), span // 2)

        def hash_kgram(position: Column) -> Column:
            shifted = (
                F.shiftleft(F.get(hashes, position + (offset - 1)), offset)
                for offset in range(k)
            )
            return (
                reduce(lambda acc, x: acc.bitwiseXOR(x), shifted).bitwiseAND(
                    ~_POSITION_BITS
                )
                + position
            )

        kgrams = F.transform(one_based_sequence(F.size(hashes) - k + 1), hash_kgram)
        return F.struct(
            F.lit(span).alias("span"),
            F.lit(span - k + 1).alias("width"),
            kgrams.alias("grams"),
        )

    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    kgrams_by_span = df.select(
        "*",
        F.inline(
            let(
                word_hashes,
                lambda hashes: F.array(*(build_kgrams(hashes, n) for n in spans)),
            )
        ),
    )
    windows = kgrams_by_span.withColumn(
        "run", F.explode(one_based_sequence(F.size("grams") - F.col("width") + 1))
    )
    window_minima = windows.withColumn(
        "smallest", F.expr("array_min(slice(grams, run, width))")
    )
    return window_minima.where(
        "if(run = 1, true, smallest != array_min(slice(grams, run - 1, width)))"
    ).selectExpr(
        *df.columns,
        "span",
        f"smallest & {~_POSITION_BITS} AS fingerprint",
        f"int(smallest & {_POSITION_BITS}) - 1 AS position",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``words`` of each distinct benchmark window and the ids of the items that contain it.

    A short item is winnowed over its first ``span`` words, a power of two, to limit the spans computed for the corpus.
    """

    def build_sliding_windows(item_words: Column) -> Column:
        window_size = F.least(F.size(item_words), F.lit(window_words))
        return F.transform(
            one_based_sequence(F.size(item_words) - window_size + 1),
            lambda start: F.slice(item_words, start, window_size),
        )

    spans = F.lit(
        [*(1 << power for power in range(window_words.bit_length())), window_words]
    )
    return (
        benchmark.select(
            "item_id",
            F.explode(let(plain_words(text_or_empty()), build_sliding_windows)).alias(
                "words"
            ),
        )
        .where("size(words) > 0")
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn(
            "span", F.array_max(F.filter(spans, lambda span: span <= F.size("words")))
        )
    )


def _split_into_segments(docs: DataFrame, window_words: int) -> DataFrame:
    """Split each text into overlapping segments so that every window is fully contained in one of them."""

    def build_segments(words: Column) -> Column:
        def slice_segment(offset: Column) -> Column:
            segment_words = F.slice(
                words, offset + 1, _SEGMENT_WORDS + window_words - 1
            )
            return F.struct(offset.alias("offset"), segment_words.alias("words"))

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_SEGMENT_WORDS)), slice_segment
        )

    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    return texts.select(
        "row_key", F.inline(let(plain_words(F.col("text")), build_segments))
    )


def _with_context_words(seeds: DataFrame, window_words: int) -> DataFrame:
    """Keep only the context words around each fingerprint, so a match can be extended without the full text."""
    return seeds.withColumn(
        "words_before", F.least("position", F.lit(window_words - 1))
    ).selectExpr(
        "row_key",
        "fingerprint",
        "words_before",
        f"slice(words, position - words_before + 1, words_before + {window_words}) AS around",
        "offset + position AS position",
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each fingerprint match to the full candidate window in the document."""
    # Spark may evaluate the slice before the filter, so the slice bounds must be valid for every row.
    return (
        matches.where("words_before >= lead")
        .selectExpr(
            "row_key",
            "position - lead AS start",
            "slice(around, greatest(words_before - lead, 0) + 1, length) AS words",
        )
        .selectExpr(
            "row_key",
            "start",
            "start + size(words) AS end",
            "array_join(words, ' ') AS window",
        )
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    hits_by_doc = hits.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("windows"),
        F.collect_set("item_ids").alias("item_lists"),
    )
    return hits_by_doc.selectExpr(
        "row_key",
        "sort_array(array_distinct(flatten(transform(windows, w -> sequence(w.start, w.end - 1))))) AS hit",
        "sort_array(array_distinct(flatten(item_lists))) AS item_ids",
    ).selectExpr(
        "row_key",
        "bigint(size(hit)) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
            filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
            (first, last) -> named_struct('start', first, 'end', last + 1)
        ) AS hit_spans""",
        "item_ids",
    )
