"""Detect secrets and their associated logins and endpoints using only built-in Spark functions.

Strong candidates are always reported. Weak candidates, such as short passwords, usernames or hosts,
look like ordinary text in isolation, so they are reported only when a complementary candidate is
nearby in the same scope. A complementary pair is a secret and either an identifier or an endpoint.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillroll.functions.rows import build_struct
from tillroll.llm.documents import select_key_and_text, join_findings
from tillroll.sources.scratch import stage

DEFAULT_MAX_DISTANCE = 200

_SECRET = "secret"
_LOCATOR = "locator"
_BREAK = "break"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, credential: int>>"
_UTF32_BYTES = 4
_UTF32_BOM = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule whose candidates are the group ending each leftmost, non-overlapping match."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_URL_COMPONENT_PATTERN = r"""[^\s/@:"'<>\[\]]{1,256}"""

STRONG_RULES = (
    DetectionRule(
        "assign",
        _SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    DetectionRule("access", _LOCATOR, r"AKIA[A-Z0-9]{12,}"),
    DetectionRule("hex", _SECRET, r"[0-9a-f]{32,}"),
)

WEAK_RULES = (
    DetectionRule(
        "password",
        _SECRET,
        r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token"
        rf"""|(?:api|access|account|private|secret)_?key){_ASSIGNMENT_PATTERN}([^\s"',;<>()\[\]{{}}]+)""",
        group=1,
        min_length=3,
    ),
    DetectionRule(
        "password",
        _SECRET,
        rf"://{_URL_COMPONENT_PATTERN}:({_URL_COMPONENT_PATTERN})(?=@)",
        group=1,
    ),
    # 40 mixed-case Base64 characters: the format of an AWS secret access key.
    DetectionRule(
        "key",
        _SECRET,
        r"(?<![\w+/])(?=[A-Za-z0-9+/]{40}(?![\w+/=]))(?=.{0,39}[A-Z])(?=.{0,39}[a-z]).{40}",
    ),
    DetectionRule(
        "login",
        _LOCATOR,
        r"(?i)(?<![a-z])(?:user(?:[_ ]?name)?|login|uid|account(?:_?name)?"
        rf"|(?:user|client|account|app|key)[_ ]?s?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        group=1,
    ),
    DetectionRule(
        "login",
        _LOCATOR,
        rf"://({_URL_COMPONENT_PATTERN})(?=:{_URL_COMPONENT_PATTERN}@)",
        group=1,
    ),
    DetectionRule(
        "endpoint",
        _LOCATOR,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!://)",
        group=1,
    ),
    DetectionRule(
        "endpoint", _LOCATOR, r"://(?:[^\s/@]{1,513}@)?([\w.-]*\w(?::\d+)?)", group=1
    ),
)

# A scope ends at a blank line, a line of dashes, or a section header such as `[database]`.
_SCOPE_BREAK_RULE = DetectionRule(
    "break", _BREAK, r"\n[ \t\r]*+(?:-{3,}|\[[^\]\n]{1,80}\])?[ \t\r]*+(?=\n)"
)

_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_BREAK_RULE)


def scan_secrets(
    docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and detected `spans`. Null or empty text has no spans.

    A span has a `kind`, and `start` and exclusive `end` offsets in code points. `reach` is the
    maximum distance, in code points, between linked candidates. `credential` is the start offset of
    the first linked secret, or null for an unlinked strong candidate. Spans are sorted by start
    offset, then by rule order.

    For an assignment, the span covers only the value. With `whole_matches`, a strong candidate's
    span covers the full regex match, including the name. Links and `credential` always use the
    value offsets.
    """
    spans = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    docs_with_spans = join_findings(
        docs, _find_secret_spans(docs, reach, whole_matches)
    )
    return docs_with_spans.select(col("key.id").alias("doc_id"), spans)


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int = DEFAULT_MAX_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each `scan_secrets` span in `text` with `mask`, preserving all rows and columns.

    Overlapping or adjacent spans share one mask. If `length_column` exists, it is updated with the
    redacted length. Rows without spans, including those with null text, are unchanged.
    """
    # Bind the encoded text to a lambda argument so it is encoded once rather than once per span.
    encoded = array(encode(make_valid_utf8("row.text"), "UTF-32"))
    masked = transform(encoded, lambda text: _mask_spans(text, col("spans"), mask))[0]
    docs_with_spans = join_findings(docs, _find_secret_spans(docs, reach))
    docs_with_spans = docs_with_spans.withColumn(
        "masked", when(col("spans").isNotNull(), masked)
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_column in docs.columns:
        length = coalesce(F.length("masked"), col("row")[length_column])
        row = row.withField(length_column, length)
    return docs_with_spans.select(row.alias("row")).select("row.*")


def _find_secret_spans(
    docs: DataFrame, reach: int, whole_matches: bool = False
) -> DataFrame:
    """Return `key` and `spans` for each document with at least one span."""
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates = stage(_extract_candidates(select_key_and_text(docs)))
    strong_candidates = candidates.filter(col("rule") < len(STRONG_RULES)).drop("scope")
    findings = (
        _link_candidates(candidates, reach)
        .unionByName(strong_candidates, allowMissingColumns=True)
        .groupBy("key", "start", "rule", "end")
        .agg(
            F.min("credential").alias("credential"),
            F.min("match_start").alias("match_start"),
        )
    )
    if whole_matches:
        findings = findings.withColumn("start", coalesce("match_start", "start"))
    sorted_spans = sort_array(
        collect_list(struct("start", "rule", "end", "credential"))
    )

    def format_span(span: Column) -> Column:
        kind = _get_rule_attribute("kind", span["rule"])
        return struct(kind, span["start"], span["end"], span["credential"])

    return findings.groupBy("key").agg(
        transform(sorted_spans, format_span).cast(_SPANS_TYPE).alias("spans")
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return each candidate's `key`, `scope`, `rule` index, `start`, `end` and `match_start`."""
    # Every identifier or endpoint match contains one of these markers, so linking requires one.
    may_link = greatest(
        *(col("text").contains(marker) for marker in (":", "=", "AKIA"))
    )
    matches = concat(
        *(
            _extract_matches(
                rule_index, rule, lit(True) if rule in STRONG_RULES else col("may_link")
            )
            for rule_index, rule in enumerate(_RULES)
        )
    )
    distinct_matches = (
        texts.withColumn("may_link", may_link).select("key", inline(matches)).distinct()
    )

    # Each window partition holds one document's matches, deduplicated across repeated rows.
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("ordinal"))
    with_offsets = (
        distinct_matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("matched"))
        .filter(col("length") >= _get_rule_attribute("min_length", col("rule")))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_break = _get_rule_attribute("role", col("rule")) == _BREAK
    is_strong = col("rule") < len(STRONG_RULES)
    return (
        with_offsets.withColumn("scope", count_if(is_break).over(preceding_window))
        .withColumn(
            "covered_to", F.max(when(is_strong, col("end"))).over(preceding_window)
        )
        .filter(~is_break & (is_strong | (col("end") > zeroifnull("covered_to"))))
        .select("key", "scope", "rule", "start", "end", "match_start")
    )


def _extract_matches(
    rule_index: int, rule: DetectionRule, should_scan: Column
) -> Column:
    """Return an array with one struct per regex match.

    `matched` is the full match length, `length` is the capture group length, and `advance` is the
    distance from the end of the previous match to the end of this one.
    """
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_match(segment: Column, ordinal: Column) -> Column:
        match_length = F.length(segment["match"])
        value_length = F.length(segment["value"])
        advance = F.length(segment["gap"]) + match_length
        return build_struct(
            rule=rule_index,
            ordinal=ordinal,
            advance=advance,
            matched=match_length,
            length=value_length,
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()), build_match
    )
    return when(should_scan & text.rlike(rule.pattern), matches).otherwise(array())


def _link_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return both candidates of each complementary pair, with the secret's start offset.

    This range join buckets offsets by `max_distance` code points. A candidate joins only those that
    start in the bucket where it ends or the next one, so the cost stays linear in the number of
    candidates per scope.
    """
    is_secret = _get_rule_attribute("role", col("rule")) == _SECRET
    span = struct("start", "rule", "end")
    end_bucket = floor(col("end") / max_distance)
    left = candidates.select(
        "key",
        "scope",
        is_secret.alias("secret_first"),
        explode(array(end_bucket, end_bucket + 1)).alias("stretch"),
        span.alias("first"),
    )
    right = candidates.select(
        "key",
        "scope",
        (~is_secret).alias("secret_first"),
        floor(col("start") / max_distance).alias("stretch"),
        span.alias("second"),
    )
    links = left.join(right, ["key", "scope", "secret_first", "stretch"]).filter(
        (col("second.start") - col("first.end")).between(0, max_distance)
    )
    secret = when(col("secret_first"), col("first")).otherwise(col("second"))
    linked_spans = inline(array("first", "second"))
    return links.select("key", linked_spans, secret["start"].alias("credential"))


def _get_rule_attribute(attribute: str, rule_index: Column) -> Column:
    return get(lit([getattr(rule, attribute) for rule in _RULES]), rule_index)


def _mask_spans(utf32_text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single mask.

    Spark scans a string from the start to slice it, but can index fixed-width bytes directly.
    """
    # With starts and ends sorted independently, each gap runs from the nth end to the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), -1)
    gap_ends = array_append(
        spans["start"], (F.length(utf32_text) / _UTF32_BYTES).cast("int") + 1
    )

    def extract_gap(start: Column, end: Column) -> Column:
        offset = greatest(start, lit(0))
        gap_bytes = substr(
            utf32_text, offset * _UTF32_BYTES + 1, (end - offset) * _UTF32_BYTES
        )
        # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return when(start < end, decode(concat(lit(_UTF32_BOM), gap_bytes), "UTF-32"))

    return array_join(zip_with(gap_starts, gap_ends, extract_gap), mask)
