"""Secret scanning that correlates the parts of a credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are
specific enough to be reported as standalone findings. Others, such as a user name or a bare
key-like string, are *weak*: they are reported only if a complementary part occurs anywhere in the
same scope. A secret complements an identifier or an endpoint, and vice versa.

Uses only built-in Spark functions. Each text is read once; only match positions are materialized
and shuffled, never the matched values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    expr,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flowtide.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum distance, in characters, between two parts that are listed as each other's partners.
MAX_PAIR_DISTANCE = 200

# A scope ends at a blank line, a "---" line or a "[section]" line.
SCOPE_BOUNDARY_PATTERN = r"\n[ \t]*+(?:---|\[[^\]\n]{1,80}\])?[ \t\r]*+(?=\n)"

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_MATCH_ALL_PATTERN = "^"


@dataclass(frozen=True)
class CredentialPart:
    """A detection rule for one kind of credential part.

    Attributes:
        kind: The name reported in findings.
        role: `IDENTIFIER`, `SECRET` or `ENDPOINT`.
        pattern: A Java regex that must not match the empty string.
        alone_if: A regex that a match must satisfy to be a standalone finding; other matches get
            the kind ``weak_<kind>``. If None, all matches are weak.
        needs: Substring prefilter. Every match must contain at least one of these strings, and
            texts that contain none are skipped.
    """

    kind: str
    role: str
    pattern: str
    alone_if: str | None = None
    needs: tuple[str, ...] = ("",)


CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        alone_if=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
        needs=(":", "="),
    ),
    CredentialPart(
        "access",
        IDENTIFIER,
        "AKIA[A-Z0-9]{12,}",
        alone_if=_MATCH_ALL_PATTERN,
        needs=("AKIA",),
    ),
    CredentialPart("hex", SECRET, "[0-9a-f]{32,}", alone_if=_MATCH_ALL_PATTERN),
    # Forty mixed-case base64 characters, as in a cloud secret access key.
    CredentialPart(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))"
        r"(?=.{0,39}[a-z])(?=.{1,39}[A-Z])(?=.{0,39}[0-9+/]).{40}",
    ),
    CredentialPart(
        "pwd",
        SECRET,
        rf"""(?i)(?<![a-z])p(?:wd|ass){_ASSIGNMENT_PATTERN}[^\s"';]+""",
        needs=(":", "="),
    ),
    CredentialPart(
        "url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs=(":",)
    ),
    CredentialPart(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|key|app)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
        needs=(":", "="),
    ),
    CredentialPart(
        "email",
        IDENTIFIER,
        r"(?<![\w.+-])[\w.+-]++@[\w-]++\.[\w.-]*[A-Za-z]",
        needs=("@",),
    ),
    CredentialPart(
        "ip_address", ENDPOINT, r"\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d+)?(?!\d)"
    ),
    CredentialPart(
        "url",
        ENDPOINT,
        r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]+""",
        needs=("://",),
    ),
    CredentialPart(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9][\w.-]*+(?!://)(?::\d+)?",
        needs=(":", "="),
    ),
)


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then ``parts`` order.

    A finding has ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), ``weak``, and ``partners``: the start offsets of complementary parts within
    ``reach`` characters. ``reach`` does not affect which findings are reported, so a weak finding
    may have no partners. Matches of each kind are leftmost and non-overlapping across the full
    text. Null or empty text has no findings. Every row is scanned independently, even if its id is
    null or duplicated.
    """
    doc_matches = materialize(_matches(docs, parts), "credential-parts")
    spans = _locate_matches(doc_matches.filter("size(matches) > 0"), parts)
    partners = _join_nearby_matches(spans, reach)
    scope_window = Window.partitionBy("row", "scope")
    is_secret = col("role") == SECRET
    has_complement = bool_or(is_secret).over(scope_window) & bool_or(~is_secret).over(
        scope_window
    )
    flagged = spans.withColumn("complemented", has_complement)
    joined = flagged.join(partners, ["row", "part", "start"], "left")

    kinds = lit([[p.kind, f"weak_{p.kind}" if p.alone_if else p.kind] for p in parts])
    finding = struct(
        kinds[col("part")][col("weak").cast("int")].alias("kind"),
        *("role", "start", "end", "weak"),
        coalesce("partners", array()).alias("partners"),
    )
    reported = when(
        ~col("weak") | col("complemented"),
        struct("start", "part", finding.alias("finding")),
    )
    findings = sort_array(collect_list(reported))["finding"].alias("findings")
    matched_docs = joined.groupBy("row", "doc_id").agg(findings).drop("row")
    unmatched_docs = doc_matches.filter("size(matches) = 0").select(
        "doc_id", array().alias("findings")
    )
    return matched_docs.unionByName(unmatched_docs)


def _matches(docs: DataFrame, parts: Sequence[CredentialPart]) -> DataFrame:
    """Encode each match as its length and preceding gap. Scope boundaries use the last part index."""
    text = col("text")

    def contains_any(substrings: Sequence[str]) -> Column:
        return exists(lit(list(substrings)), lambda substring: text.contains(substring))

    part_matches = [
        _extract_matches(
            text, index, part.pattern, part.alone_if, contains_any(part.needs)
        )
        for index, part in enumerate(parts)
    ]
    boundaries = _extract_matches(
        text, len(parts), SCOPE_BOUNDARY_PATTERN, None, size("matches") > 1
    )
    return docs.select("doc_id", "text", concat(*part_matches).alias("matches")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        concat("matches", boundaries).alias("matches"),
    )


def _extract_matches(
    text: Column,
    part_index: int,
    pattern: str,
    standalone_pattern: str | None,
    prefilter: Column,
) -> Column:
    def encode_match(match: Column, gap: Column) -> Column:
        is_weak = (
            lit(True)
            if standalone_pattern is None
            else ~match.rlike(standalone_pattern)
        )
        lengths = length(gap).alias("gap"), length(match).alias("length")
        return struct(lit(part_index).alias("part"), *lengths, is_weak.alias("weak"))

    def encode_matches(matches: Column) -> Column:
        return zip_with(
            matches, F.slice(split(text, pattern), 1, size(matches)), encode_match
        )

    extracted = array(when(prefilter, regexp_extract_all(text, lit(pattern), 0)))
    return flatten(
        transform(
            F.filter(extracted, lambda matches: size(matches) > 0), encode_matches
        )
    )


def _locate_matches(
    doc_matches: DataFrame, parts: Sequence[CredentialPart]
) -> DataFrame:
    """Return one row per match with its ``start``, ``end``, ``scope`` and ``role``."""
    part_window = Window.partitionBy("row", "part").orderBy("position")
    is_boundary = col("part") == len(parts)
    return (
        doc_matches.repartition("row")
        .select("row", "doc_id", posexplode("matches").alias("position", "match"))
        .select("row", "doc_id", "position", "match.*")
        .withColumn("end", F.sum(col("gap") + col("length")).over(part_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_boundary).over(Window.partitionBy("row").orderBy("start")),
        )
        .filter(~is_boundary)
        .withColumn("role", get(lit([part.role for part in parts]), "part"))
        .drop("position", "gap", "length")
    )


def _join_nearby_matches(spans: DataFrame, reach: int) -> DataFrame:
    """Range join complementary matches within ``reach``, using bins of about that width.

    Matches of one kind don't overlap, so bins stay small however many matches a document has.
    """

    def explode_bins(margin: int) -> DataFrame:
        lower = f"greatest(start - {margin}, 0)"
        upper = f"(end + {margin})"
        bins = f"explode(sequence({lower} div {reach + 1}, {upper} div {reach + 1}))"
        return spans.withColumn("bin", expr(bins))

    join_keys = ["row", "scope", "bin"]
    candidates = explode_bins(0).select(
        *join_keys, struct("role", "start", "end").alias("other")
    )
    return (
        explode_bins(reach)
        .join(candidates, join_keys)
        .filter(f"(role = '{SECRET}') != (other.role = '{SECRET}')")
        .filter(f"other.start <= end + {reach} AND start <= other.end + {reach}")
        .groupBy("row", "part", "start")
        .agg(sort_array(collect_set("other.start")).alias("partners"))
    )
