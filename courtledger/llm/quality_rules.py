"""Quality filters based on divergence from per-language character and word distributions.

The rules are native Spark SQL expressions. Applying them takes a single scan with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.columns import bind, sanitize_text, with_fields
from courtledger.operators.rows import top_n_per_group
from courtledger.session import checkpoint_as_table
from courtledger.sources.literals import literal_array

# Anything but ASCII whitespace; Java matches a character class faster than its negation.
_WORD = r"[\x21-\x{10FFFF}\x00-\x08\x0E-\x1F]+"
_SYMBOL = "[#*$%&|<>]"
_LOWER_CASE_OR_SPACE = r"[\p{Ll}\x20\x09-\x0D]+"

# Character classes other than lowercase letters: symbols, uppercase letters, caseless letters and
# combining marks, digits, punctuation, and everything else.
_CHAR_CLASSES = (
    _SYMBOL,
    r"[\p{Lu}\p{Lt}]",
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"\p{N}",
    r"[\p{P}&&[^#*%&]]",
    r"[^\p{L}\p{M}\p{N}\p{P}$|<>]",
)
_REPEAT_WINDOW = 3
_MAX_COMMON_WORD_LENGTH = 40
_REFERENCE_SCHEMA = (
    "lang string, class_shares array<double>, words array<string>, shares array<double>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes and most common ``words``.

    ``shares`` has one extra trailing entry for all other words combined.
    """

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Histograms of short texts are noisy, so each distance threshold applies only to texts that
    reach a minimum length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.27
    min_words_for_words: int = 100


def fit_references(
    docs: DataFrame,
    common_words: int = 16,
    min_words: int = 500,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Compute reference distributions for each ``lang`` from its prose documents.

    A text counts as prose if at most 1% of its characters are symbols. Languages need at least
    ``min_words`` words, and only the ``max_languages`` largest are returned, which bounds the data
    collected to the driver. Ties in word frequency are broken alphabetically.
    """
    text = sanitize_text("text")
    word = F.col("word")
    count = F.col("count")
    is_prose = 100 * F.regexp_count(text, F.lit(_SYMBOL)) <= F.length(text)
    vocabulary = checkpoint_as_table(
        docs.filter(F.col("lang").isNotNull() & is_prose)
        .select(
            F.col("lang").cast("string"), F.explode(_extract_words(text)).alias("word")
        )
        .groupBy("lang", "word")
        .count()
    )
    class_totals = [
        F.sum(F.col("classes")[i] * count) for i in range(len(_CHAR_CLASSES) + 1)
    ]
    totals = (
        vocabulary.withColumn("classes", _count_char_classes(word, F.length(word)))
        .groupBy("lang")
        .agg(F.sum(count).alias("n_words"), F.array(*class_totals).alias("classes"))
        .filter(F.col("n_words") >= min_words)
    )
    short_words = vocabulary.filter(F.length(word) <= _MAX_COMMON_WORD_LENGTH)
    top_words = (
        top_n_per_group(short_words, ["lang"], [count.desc(), word], common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias(
                "common"
            )
        )
    )
    languages = (
        totals.join(top_words, "lang")
        .orderBy(F.desc("n_words"), "lang")
        .take(max_languages)
    )
    return [_build_reference(*language) for language in languages]


def _build_reference(
    lang: str, n_words: int, class_counts: list[int], top_words: list[tuple]
) -> LanguageReference:
    _, words, counts = zip(*top_words)
    word_probs = [count / n_words for count in (*counts, n_words - sum(counts))]
    return LanguageReference(
        lang, [count / sum(class_counts) for count in class_counts], words, word_probs
    )


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag, overwriting existing columns of the same names.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by repeated trigrams. ``base_failed``
    flags texts that are too short or too repetitive; null text is treated as empty and fails.
    Other texts are kept unless ``class_distance`` or ``word_distance``, the Jensen-Shannon
    distances from the reference for ``reference_lang``, exceeds its threshold.

    The reference is looked up by the document's ``lang``, falling back to the nearest one if
    ``lang`` is null or unknown. A distance is null, and its check is skipped, if the text is too
    short or there are no references. Rows are evaluated independently, including duplicates.
    """
    text = sanitize_text("text")
    all_refs = literal_array(
        [asdict(reference) for reference in references], _REFERENCE_SCHEMA
    )
    matching_refs = F.filter(
        all_refs, lambda reference: reference.lang == F.col("lang").cast("string")
    )
    candidates = F.when(F.size(matching_refs) > 0, matching_refs).otherwise(all_refs)
    profile = bind(
        _extract_words(text), lambda words: _build_profile(text, words, candidates)
    )
    return with_fields(
        docs, bind(profile, lambda metrics: _evaluate_profile(metrics, thresholds))
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _count_char_classes(text: Column, word_chars: Column) -> Column:
    """Return the count for each of ``_CHAR_CLASSES``, followed by the lowercase letter count.

    Lowercase letters are stripped first so the remaining patterns scan much less text.
    """
    return bind(
        F.regexp_replace(text, _LOWER_CASE_OR_SPACE, ""),
        lambda stripped: F.array(
            *[F.regexp_count(stripped, F.lit(pattern)) for pattern in _CHAR_CLASSES],
            word_chars - F.length(stripped),
        ),
    )


def _count_words(words: Column, top_words: Column) -> Column:
    """Return the count for each of ``top_words``, followed by the count of all other words."""
    return bind(
        F.transform(
            top_words, lambda word: F.size(words) - F.size(F.array_remove(words, word))
        ),
        lambda counts: F.array_append(
            counts, (F.size(words) - _array_sum(counts)).cast("int")
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return bind(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate key. The values' sort order must start with that key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, matches_neighbor)

    return bind(F.sort_array(values), filter_duplicates)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as packed integers (hash in the high bits, position in the low bits),
    so only those with matching hashes need a string comparison.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    candidates = _find_duplicates_by_key(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.phrase
    )
    positions = F.transform(
        repeated.start, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(words) > _REPEAT_WINDOW, n_covered).otherwise(0)


def _build_profile(text: Column, words: Column, references: Column) -> Column:
    def add_word_counts(reference: Column) -> Column:
        return reference.withField("word_counts", _count_words(words, reference.words))

    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        _count_char_classes(text, F.length(F.concat_ws("", words))).alias(
            "class_counts"
        ),
        _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        F.transform(references, add_word_counts).alias("references"),
    )


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution.

    ``counts`` must sum to ``total``.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    observed_probs = F.transform(
        counts, lambda count: count / F.greatest(total, F.lit(1))
    )
    terms = F.zip_with(
        observed_probs, reference_probs, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _evaluate_profile(profile: Column, thresholds: QualityThresholds) -> Column:
    n_words = profile.n_words
    word_chars = _array_sum(profile.class_counts).cast("bigint")
    is_repetitive = (
        100 * profile.n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive

    def compute_distances(reference: Column) -> Column:
        return F.struct(
            jensen_shannon_distance(
                reference.word_counts, n_words, reference.shares
            ).alias("words"),
            jensen_shannon_distance(
                profile.class_counts, word_chars, reference.class_shares
            ).alias("chars"),
            reference.lang.alias("lang"),
        )

    def build_result(nearest: Column) -> Column:
        class_distance = F.when(
            word_chars >= thresholds.min_chars_for_classes, nearest.chars
        )
        word_distance = F.when(n_words >= thresholds.min_words_for_words, nearest.words)
        diverges = (class_distance > thresholds.max_class_distance) | (
            word_distance > thresholds.max_word_distance
        )
        return F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            profile.class_counts[_CHAR_CLASSES.index(_SYMBOL)]
            .cast("bigint")
            .alias("n_symbols"),
            profile.n_dup_lines.alias("n_dup_lines"),
            profile.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(diverges, F.lit(False))).alias("kept"),
            nearest.lang.alias("reference_lang"),
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
        )

    return bind(
        F.array_min(F.transform(profile.references, compute_distances)), build_result
    )
