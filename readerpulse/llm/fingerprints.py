"""Document fingerprinting by consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

A text is a bag of words weighted by term frequency. Two fingerprints match on a sample with probability equal to
the generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.columns import (
    one_based_sequence,
    let,
    literal_column,
    plain_words,
    unique_column_name,
    text_or_empty,
)

SAMPLE_DIGITS = 4
# Samples are drawn in blocks, which keeps the generated code small enough for the JVM to compile cheaply.
SAMPLES_PER_BLOCK = 8

# A text's minimum draw is exponentially distributed with rate equal to its total weight. It exceeds this multiple of
# its mean once in 10^9 samples, so the logarithms can be skipped for draws whose lower bound is above that cutoff.
_OUT_OF_REACH = 21.0


def fingerprint_documents(
    docs: DataFrame, samples: int = 32, seed: int = 0
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``: four hexadecimal digits for each of ``samples`` weighted samples.

    Words are split on ASCII punctuation and whitespace, with A-Z lowercased. Identical texts have the same
    fingerprint, as do all texts that are null or have no words. The other columns are preserved as grouping
    keys, including nulls, so rows that are identical in every column are deduplicated.
    """
    if samples < 1 or samples % SAMPLES_PER_BLOCK:
        raise ValueError(f"samples must be a multiple of {SAMPLES_PER_BLOCK}")
    text_hash_col, term_col, block_col, part_col = (
        unique_column_name(docs, name)
        for name in ("_text_hash", "_term", "_block", "_part")
    )
    hashed_docs = docs.withColumn(text_hash_col, F.xxhash64(text_or_empty()))
    group_keys = [literal_column(name) for name in hashed_docs.drop("text").columns]
    terms = hashed_docs.withColumn(term_col, F.explode_outer(_term_frequencies(seed)))
    term_blocks = terms.withColumn(
        block_col, F.explode(F.lit(list(range(samples // SAMPLES_PER_BLOCK))))
    )
    # A draw depends only on the word and its step, so the minimum draw is enough to identify the sample.
    sample_hashes = (
        f"xxhash64(min({_log_sample_sql(term_col, block_col, sample_index)}))"
        for sample_index in range(SAMPLES_PER_BLOCK)
    )
    digits_sql = " || ".join(
        f"lpad(hex({sample_hash} & {16**SAMPLE_DIGITS - 1}), {SAMPLE_DIGITS}, '0')"
        for sample_hash in sample_hashes
    )
    return (
        term_blocks.groupBy(*group_keys, block_col)
        .agg(F.expr(digits_sql).alias(part_col))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(block_col, part_col)))[part_col].alias(
                part_col
            )
        )
        .withColumn("fingerprint", F.lower(F.array_join(part_col, "")))
        .drop(text_hash_col, part_col)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of samples on which two fingerprints match."""
    n_samples = (F.length(left) / SAMPLE_DIGITS).cast("int")

    def get_sample(fingerprint: Column, position: Column) -> Column:
        return F.substring(
            fingerprint.cast("binary"),
            (position - 1) * SAMPLE_DIGITS + 1,
            SAMPLE_DIGITS,
        )

    return (
        F.size(
            F.filter(
                one_based_sequence(n_samples),
                lambda position: get_sample(left, position)
                == get_sample(right, position),
            )
        )
        / n_samples
    )


def _term_frequencies(seed: int) -> Column:
    """Compute term frequencies within each row by run-length encoding the sorted word hashes."""

    def run_length_encode(hashes: Column) -> Column:
        def build_term(end: Column, weight: Column) -> Column:
            return F.struct(
                F.get(hashes, end - 1).alias("word"),
                F.when(weight > 1, F.log(weight)).otherwise(0.0).alias("log_weight"),
                (_OUT_OF_REACH * weight / F.size(hashes)).alias("reach"),
            )

        def build_terms(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: build_term(
                    end, end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
                ),
            )

        run_ends = F.filter(
            one_based_sequence(F.size(hashes)),
            lambda end: ~F.get(hashes, end - 1).eqNullSafe(F.get(hashes, end)),
        )
        return let(run_ends, build_terms)

    return let(
        F.sort_array(
            F.transform(
                plain_words(text_or_empty()), lambda word: F.xxhash64(F.lit(seed), word)
            )
        ),
        run_length_encode,
    )


def _log_sample_sql(term_col: str, block_col: str, sample_index: int) -> str:
    """Build the SQL expression for the logarithm of a word's draw ``c / exp(r * (step - offset + 1))``.

    ``r`` and ``c`` are Gamma(2, 1), each the negative logarithm of a product of two uniforms, ``offset`` is uniform,
    and ``step = floor(ln(weight) / r + offset)``. The random values come from word hashes, so they match across texts.
    The lower bound of a draw is ``exp(-r) * (1 - exp(-c)) / weight``.
    """

    def build_uniform_sql(index: int) -> str:
        word_hash = f"xxhash64({term_col}.word ^ shiftleft({block_col}, 8) ^ {2 * sample_index + index // 4})"
        bits = f"shiftright({word_hash}, {16 * (index % 4)}) & 65535"
        return f"((({bits}) + 0.5D) * {2.0**-16}D)"

    exp_minus_r = f"({build_uniform_sql(0)} * {build_uniform_sql(1)})"
    exp_minus_c = f"({build_uniform_sql(2)} * {build_uniform_sql(3)})"
    offset = build_uniform_sql(4)
    step = f"if({term_col}.log_weight = 0, 0, floor({term_col}.log_weight / -ln({exp_minus_r}) + {offset}))"
    log_draw = f"ln(-ln({exp_minus_c})) + ln({exp_minus_r}) * ({step} - {offset} + 1)"
    return (
        f"if({exp_minus_r} * (1 - {exp_minus_c}) <= {term_col}.reach, {log_draw}, null)"
    )
