"""License detection by TF-IDF cosine similarity to templates, with directory-based inheritance.

A file's *passages* are its sentences and paragraphs at any position, runs of a few paragraphs, and,
for a license file, the full text. A passage is pruned only if an upper bound proves that it cannot
reach the cosine threshold for any template. Each remaining distinct passage is compared with the
templates once, as a sparse vector of unigrams and bigrams. Weights are derived from the templates
only, so a file's result does not depend on the rest of the corpus. A license or version without a
template may be misclassified as the most similar one.

Uses only built-in Spark functions. Texts are read once, and only passages are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import e, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    lit,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from flowtide.llm.expressions import let
from flowtide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from flowtide.operators.joins import lookup_join
from flowtide.runtime import create_literal_df, materialize

UNKNOWN_LICENSE = "NOASSERTION"
MIN_COSINE = 0.7

# Template vectors are broadcast and take up to about 30 bytes per byte of template text.
MAX_TEMPLATE_BYTES = 4 << 20

_LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][^.]*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_SENTENCE_BREAK_PATTERN = r"\n|\. (?!\d)"

# A paragraph ends at a line that is blank apart from comment markers. Notices span up to five.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%=-]*+\n"
_MAX_RUN_LENGTH = 5

# For a term that occurs n times, (1 + log n) ** 2 is at most n times this.
_MAX_SQUARED_TF = 4 / e

# Boilerplate words that surround a license name in a notice but do not help identify it.
_STOP_WORDS = """a available code covered distributed file is it licenced licensed of only or later
project provided published released subject terms the this to under v version work""".split()


class _Term(NamedTuple):
    """A template unigram or bigram, with its share of the template's squared norm."""

    key: int
    words: tuple[str, ...]
    share: float


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the license of every row, from its own ``text`` or from the directories in ``path``.

    The columns are ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` (``header``,
    ``license_file`` or ``inherited``) and ``evidence_id``, the row whose text named the license.
    The last four are null if no license is found.

    A file's own notice takes precedence over the nearest directory with a license file. A license
    file that matches no template, including an empty file, is `UNKNOWN_LICENSE` and still overrides
    those in parent directories. Among multiple matches, a grant ranks above "all rights reserved";
    ties are broken by longer evidence, then by name. A null text has no notice, and a null path
    inherits nothing. Duplicate rows get the same result; the id may be null.
    """
    if not 0 < sum(len(text.encode()) for _, text in templates) <= MAX_TEMPLATE_BYTES:
        raise ValueError(f"templates must hold from 1 to {MAX_TEMPLATE_BYTES} bytes")
    vectors = _collect_template_terms(
        _create_templates_df(files.sparkSession, templates), _count_licenses(templates)
    )
    parsed_files = materialize(
        _with_passages(files, vectors, min_cosine), "license-passages"
    )
    candidates = parsed_files.filter("is_license_file OR size(passages) > 0")
    passages = candidates.select("row", explode("passages").alias("text"))
    passages = passages.withColumn("passage", unhex(md5("text")))

    distinct_passages = passages.groupBy("passage").agg(first("text").alias("text"))
    matches = materialize(
        _match_templates(distinct_passages, templates, min_cosine), "license-matches"
    )
    file_matches = lookup_join(passages.drop("text"), matches, ["passage"], "inner")
    file_matches = candidates.join(
        file_matches.groupBy("row").agg(F.min("match").alias("match")), "row", "left"
    )
    unknown_match = _build_match_struct(
        lit(2), lit(0.0), lit(UNKNOWN_LICENSE), lit(None).cast("double")
    )
    file_matches = file_matches.withColumn(
        "match", coalesce("match", when(col("is_license_file"), unknown_match))
    )
    file_matches = file_matches.withColumn(
        "match", col("match").withField("evidence_id", col("doc_id"))
    )
    file_matches = materialize(file_matches.drop("passages"), "own-licenses")

    declared = file_matches.filter("match IS NOT NULL").withColumn(
        "origin", expr("if(is_license_file, 'license_file', 'header')")
    )
    undeclared = parsed_files.filter("NOT is_license_file AND size(passages) = 0").drop(
        "passages"
    )
    undeclared = undeclared.unionByName(
        file_matches.filter("match IS NULL").drop("match")
    )
    nearest = _find_nearest_licenses(
        undeclared.select("directory"), declared.filter("is_license_file")
    )
    inherited = lookup_join(
        undeclared, materialize(nearest, "directory-licenses"), ["directory"]
    )
    inherited = inherited.withColumn(
        "origin", when(col("match").isNotNull(), "inherited")
    )
    return declared.unionByName(inherited).select(
        "doc_id", "path", "match.license", "match.cosine", "origin", "match.evidence_id"
    )


def _with_passages(
    files: DataFrame, vectors: list[set[_Term]], min_cosine: float
) -> DataFrame:
    text, path_parts = col("text"), col("steps")
    name = try_element_at(path_parts, lit(-1))
    is_license_file = coalesce(name.rlike(_LICENSE_FILE_PATTERN), lit(False))
    full_text = array(when(is_license_file, text))
    passages = concat(_possible_notices(text, vectors, min_cosine), full_text)
    cleaned_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    normalized = files.select(
        "doc_id",
        "path",
        _normalize_text(text).alias("text"),
        cleaned_parts.alias("steps"),
    )
    return normalized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "path",
        _directory_at_depth(path_parts, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        coalesce(array_distinct(array_compact(passages)), array()).alias("passages"),
    )


def _prefilter_words(vector: set[_Term], min_share: float) -> Iterator[str]:
    """Yield keywords such that every match of the template contains at least one.

    Longer words come first because they tend to be rarer. The terms with no keyword account for
    less than ``min_share`` of the squared norm, which bounds the squared cosine.
    """
    terms_by_word, remaining_terms, remaining_share = defaultdict(set), set(vector), 1.0
    for term in vector:
        for word in term.words:
            terms_by_word[word].add(term)
    for word in sorted(terms_by_word, key=lambda word: (-len(word), word)):
        if remaining_share < min_share - 1e-6:
            return
        yield word
        remaining_share -= sum(
            term.share for term in terms_by_word[word] & remaining_terms
        )
        remaining_terms -= terms_by_word[word]


def _possible_notices(
    text: Column, vectors: list[set[_Term]], min_cosine: float
) -> Column:
    """Return all sentences and runs of paragraphs that might reach ``min_cosine``.

    The squared cosine is at most the share of a passage's squared norm that comes from terms in
    the template vocabulary. In units of the maximum squared idf, each occurrence of a known term
    adds at most `_MAX_SQUARED_TF` to that norm, and any other term adds at least 1 per paragraph
    of the run that contains it. A passage can therefore match only if ``surplus`` is non-negative.
    """
    min_share = max(min_cosine, 0.0) ** 2
    gain = (1 - min_share) * _MAX_SQUARED_TF
    vocabulary = sorted({term.key for vector in vectors for term in vector})
    keywords = sorted(
        {word for vector in vectors for word in _prefilter_words(vector, min_share)}
    )

    def score_segment(segment: Column) -> Column:
        def build_score_struct(terms: Column, unknown_terms: Column) -> Column:
            n_known = size(terms) - size(unknown_terms)
            surplus = gain * n_known - min_share * size(array_distinct(unknown_terms))
            fields = {
                "text": segment,
                "surplus": surplus,
                "familiar": n_known >= size(unknown_terms),
            }
            return when(
                size(terms) > 0, struct(*(v.alias(k) for k, v in fields.items()))
            )

        def score_terms(terms: Column) -> Column:
            return let(
                F.filter(terms, lambda term: ~term.isin(vocabulary)),
                partial(build_score_struct, terms),
            )

        return let(_hash_terms(segment), score_terms)

    def split_and_score(delimiter: Column) -> Column:
        return array_compact(transform(split(text, delimiter), score_segment))

    def may_match(run: Column) -> Column:
        # Each paragraph boundary adds one bigram, which may be in the vocabulary.
        return (
            aggregate(run["surplus"], gain * (size(run) - 1), lambda a, b: a + b) >= 0
        )

    def get_prefixes(run: Column) -> Column:
        return transform(run, lambda _, last: F.slice(run, 1, last + 1))

    def find_candidate_runs(paragraphs: Column) -> Column:
        def find_runs_at(_: Column, index: Column) -> Column:
            longest = array(
                *(get(paragraphs, index + offset) for offset in range(_MAX_RUN_LENGTH))
            )
            return F.filter(let(array_compact(longest), get_prefixes), may_match)

        runs = flatten(transform(paragraphs, find_runs_at))
        return transform(runs, lambda run: array_join(run["text"], "\n"))

    def select_candidates(splits: Column) -> Column:
        sentences = F.filter(splits[0], lambda segment: segment["surplus"] >= 0)
        paragraphs = splits[1]
        # Also try only the mostly in-vocabulary paragraphs, to catch notices split by other text.
        in_vocabulary = F.filter(paragraphs, lambda segment: segment["familiar"])
        return concat(
            sentences["text"],
            find_candidate_runs(paragraphs),
            let(in_vocabulary, find_candidate_runs),
        )

    candidates = let(
        transform(
            lit([_SENTENCE_BREAK_PATTERN, _PARAGRAPH_BREAK_PATTERN]), split_and_score
        ),
        select_candidates,
    )
    has_keyword = arrays_overlap(_tokenize(text), split(lit(" ".join(keywords)), " "))
    return when(has_keyword, candidates).otherwise(array())


def _directory_at_depth(path_parts: Column, depth: Column) -> Column:
    return array_join(F.slice(path_parts, 1, depth), "/")


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _tokenize(normalized_text: Column) -> Column:
    return regexp_extract_all(normalized_text, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _hash_terms(normalized_text: Column) -> Column:
    """Return the hashes of all unigrams and bigrams after removing stop words."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, transform(next_words, lambda w, i: xxhash64(get(words, i), w))
        )

    content_words = F.filter(
        _tokenize(normalized_text), lambda word: ~word.isin(_STOP_WORDS)
    )
    return let(transform(content_words, lambda word: xxhash64(word)), append_bigrams)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the sublinear term frequency ``tf`` of each ``term`` (unigram or bigram)."""
    return (
        texts.select(
            *keys, explode(_hash_terms(_normalize_text(col("text")))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(count("*"))).alias("tf"))
    )


def _count_licenses(templates: Sequence[tuple[str, str]]) -> int:
    return len({name for name, _ in templates})


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    return create_literal_df(spark, rows, "template int, license string, text string")


def _template_weights(templates_df: DataFrame, n_licenses: int) -> DataFrame:
    """Compute the ``idf`` and L2-normalized weight (``unit``) of each ``term`` in each template."""
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    return (
        _term_frequencies(templates_df.coalesce(1), "template", "license")
        .withColumn("idf", F.log(1 + n_licenses / doc_freq))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn("unit", col("weight") / norm)
    )


def _collect_template_terms(
    templates_df: DataFrame, n_licenses: int
) -> list[set[_Term]]:
    """Collect each template's terms to the driver."""
    weights = _template_weights(templates_df, n_licenses).select(
        "template", "term", "unit"
    )
    shares = {(template, key): unit**2 for template, key, unit in weights.collect()}
    text, vectors = _normalize_text(col("text")), []
    for template, words, keys in templates_df.select(
        "template", _tokenize(text), _hash_terms(text)
    ).collect():
        content_words = [word for word in words if word not in _STOP_WORDS]
        terms = zip(keys, [*zip(content_words), *pairwise(content_words)], strict=True)
        vectors.append(
            {_Term(key, ngram, shares[template, key]) for key, ngram in terms}
        )
    return vectors


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``match`` per ``passage`` among the templates that reach ``min_cosine``."""
    n_licenses = _count_licenses(templates)
    postings = (
        _template_weights(
            _create_templates_df(passages.sparkSession, templates), n_licenses
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )

    # Unknown terms get the maximum idf. The extra null posting accumulates the squared norm.
    dot_products = (
        _term_frequencies(passages, "passage")
        .join(broadcast(postings), "term", "left")
        .withColumn("weight", col("tf") * coalesce("idf", lit(log(1 + n_licenses))))
        .withColumn(
            "posting", expr("explode(array_append(coalesce(postings, array()), NULL))")
        )
        .groupBy("passage", "posting.template", "posting.license")
        .agg(F.sum(expr("weight * coalesce(posting.unit, weight)")).alias("product"))
    )
    squared_norm = F.max(when(col("template").isNull(), col("product")))
    cosine = col("product") / sqrt(squared_norm.over(Window.partitionBy("passage")))
    is_rights_reserved = (col("license") == ALL_RIGHTS_RESERVED).cast("int")
    match = _build_match_struct(
        is_rights_reserved, F.round("product", 9), col("license"), col("cosine")
    )
    return (
        dot_products.withColumn("cosine", F.round(cosine, 9))
        .filter(col("template").isNotNull() & (col("cosine") >= min_cosine))
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _build_match_struct(
    standing: Column, evidence: Column, name: Column, cosine: Column
) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    fields = {
        "standing": standing,
        "doubt": -evidence,
        "license": name,
        "cosine": cosine,
    }
    return struct(*(value.alias(field) for field, value in fields.items()))


def _find_nearest_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the ``match`` of the deepest license file at or above each ``directory``."""
    licensed_dirs = license_files.groupBy(col("directory").alias("ancestor"))
    licensed_dirs = materialize(
        licensed_dirs.agg(F.min("match").alias("match")), "licensed-directories"
    )
    path_parts = split("directory", "/")
    ancestors = (
        materialize(directories.dropna().distinct(), "directories")
        .withColumn("depth", explode(sequence(lit(0), size(path_parts))))
        .withColumn("ancestor", _directory_at_depth(path_parts, col("depth")))
    )
    licensed_ancestors = lookup_join(ancestors, licensed_dirs, ["ancestor"], "inner")
    return licensed_ancestors.groupBy("directory").agg(
        max_by("match", "depth").alias("match")
    )
