"""Credential detection in text using only built-in Spark functions.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong detectors report their
matches regardless of context. Weak detectors produce many false positives, so their candidates are reported only
when an interval join finds a complementary part nearby in the same scope (a paragraph or a config file section).
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.corpus import (
    deduplicate_by_key,
    deduplicate_documents,
    apply_text_edits,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A Java regex whose leftmost, non-overlapping matches are candidates for one part of a credential.

    Capture group ``group`` holds the part and must end where the match ends. Parts shorter than ``min_length`` are
    dropped. ``hint`` is a cheaper prefilter regex that matches every text ``pattern`` does, so results are unchanged.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    hint: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)

_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_OPAQUE_TOKEN_PATTERN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}+={{0,2}}"
)
_PASSCODE_PATTERN = rf"""(?i)p(?<![a-z]p)(?:ass(?:word|wd|phrase)?|wd|in){_ASSIGNMENT_OPERATOR}([^\s"',;]+)"""

# The key-value prefilter uses a lookbehind from the rare ":" or "=" to avoid trying each key name at every
# position. The long-token prefilter covers the Base64 alphabet with a single character range.
_KEY_VALUE_HINT = (
    r"""[:=](?<=(?i:pass|word|wd|phrase|pin|secret|token|key|["'\x20]).)"""
)
_LONG_TOKEN_HINT = "[+-z]{20}"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        group=2,
        min_length=6,
        hint=_KEY_VALUE_HINT,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hint=_LONG_TOKEN_HINT),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", hint=_LONG_TOKEN_HINT),
    Detector("opaque", SECRET, _OPAQUE_TOKEN_PATTERN, weak=True, hint=_LONG_TOKEN_HINT),
    Detector(
        "passcode",
        SECRET,
        _PASSCODE_PATTERN,
        group=1,
        min_length=3,
        weak=True,
        hint=_KEY_VALUE_HINT,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|account|client_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        1,
        2,
        True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?:[a-z]://|(?:host|server|endpoint){_ASSIGNMENT_OPERATOR})([^\s"'<>,;]+)""",
        1,
        4,
        True,
    ),
)

# A blank line or a [section] header.
_SCOPE_BREAK = Detector("scope", "scope", r"\n(?:[ \t\r]*\n|\[[^\]\n]*\])")


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = 200
) -> DataFrame:
    """Return one row per credential part with ``doc_id``, ``kind``, ``role``, ``start``, ``end`` and ``linked``.

    Offsets are zero-based code point positions in the full text, and ``end`` is exclusive. A part is ``linked`` if a
    complementary part is within ``max_gap`` characters in the same scope; secrets pair with identifiers and
    endpoints. Parts of different kinds may overlap. Null and empty texts produce no rows; null and duplicate ids are
    handled as in ``deduplicate_by_key``. ``match_start`` is the start of the full match (an assignment's key name).
    """
    candidates = materialize_as_table(
        _candidates(deduplicate_documents(docs), detectors)
    )
    join_keys = ["doc_id", "kind", "start"]
    linked = (
        _find_linked_parts(candidates, max_gap)
        .select(*join_keys, F.lit(True).alias("linked"))
        .distinct()
    )
    findings = (
        candidates.join(linked, join_keys, "left")
        .fillna({"linked": False})
        .filter("linked OR NOT weak")
    )
    return findings.select(
        "doc_id", "kind", "role", "start", "end", "linked", "match_start"
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Deduplicate ``docs`` by key and replace each merged credential span with ``placeholder``, keeping other text."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = find_secrets(docs).withColumn(
        "covered", F.max("end").over(preceding_window)
    )
    starts_new_span = F.col("covered").isNull() | (F.col("start") > F.col("covered"))
    preceding_gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    edits = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(starts_new_span, preceding_gap))).alias(
            "kept"
        ),
        F.max("end").alias("tail"),
    )

    def redact_text(text: Column, edit: Column) -> Column:
        segments = F.transform(
            edit.kept,
            lambda span: F.substr(text, span.start + 1, span.end - span.start),
        )
        return F.concat_ws(placeholder, segments, F.substr(text, edit.tail + 1))

    return apply_text_edits(deduplicate_by_key(docs), edits, redact_text)


def _match_lengths(detector: Detector) -> Column:
    """For each match in ``text``, return the lengths of the preceding gap, the full match and the capture group."""
    pattern = F.lit(detector.pattern)
    segments = {
        "skipped": F.split("text", pattern),
        "matched": F.regexp_extract_all("text", pattern, 0),
        "part": F.regexp_extract_all("text", pattern, detector.group),
    }
    lengths = (
        F.transform(strings, lambda segment: F.length(segment)).alias(name)
        for name, strings in segments.items()
    )
    return F.when(F.rlike("text", pattern), F.arrays_zip(*lengths))


def _has_secret_candidate(detectors: Sequence[Detector]) -> Column:
    """Check whether ``text`` matches a secret or strong detector. Those sharing a ``hint`` scan most texts once."""
    text = F.col("text")
    matches_by_hint = defaultdict(list)
    for detector in detectors:
        if detector.role == SECRET or not detector.weak:
            matches_by_hint[detector.hint].append(text.rlike(detector.pattern))
    return reduce(
        or_,
        (
            text.rlike(hint) & reduce(or_, matches)
            for hint, matches in matches_by_hint.items()
        ),
        F.lit(False),
    )


def _candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all weak and strong matches with their offsets and ``scope`` index."""
    scans = [
        F.struct(
            *(
                F.lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "weak", "min_length")
            ),
            _match_lengths(detector).alias("matches"),
        )
        for detector in (*detectors, _SCOPE_BREAK)
    ]
    # Avoid a filter: predicate pushdown would run the regexes before the shuffle that parallelizes a table with few files.
    scanned = docs.select(
        "doc_id", F.inline(F.when(_has_secret_candidate(detectors), F.array(*scans)))
    )
    matches = scanned.select(
        "*", F.posexplode("matches").alias("number", "lengths")
    ).drop("matches")
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = (
        matches.repartition("doc_id")
        .withColumn(
            "end",
            F.sum(F.col("lengths.skipped") + F.col("lengths.matched")).over(
                match_window
            ),
        )
        .filter("lengths.part >= min_length")
        .withColumn("start", F.col("end") - F.col("lengths.part"))
        .withColumn("match_start", F.col("end") - F.col("lengths.matched"))
    )
    is_break = F.col("role") == _SCOPE_BREAK.role
    with_scope = with_offsets.withColumn(
        "scope",
        F.count_if(is_break).over(Window.partitionBy("doc_id").orderBy("start")),
    )
    return with_scope.filter(~is_break).select(
        "doc_id", "scope", "kind", "role", "weak", "start", "end", "match_start"
    )


def _find_linked_parts(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return candidates with a complementary part within ``max_gap`` characters. The result may contain duplicates.

    The interval join uses bins slightly wider than ``max_gap``, which bounds the comparisons per candidate even
    in a text with many candidates.
    """

    def explode_to_bins(padding: int) -> DataFrame:
        bins = F.expr(
            f"sequence((start - {padding}) div {max_gap + 1}, (end + {padding}) div {max_gap + 1})"
        )
        return candidates.withColumn("cell", F.explode(bins))

    join_condition = f"""
        own.doc_id = other.doc_id AND own.scope = other.scope AND own.cell = other.cell
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')
        AND other.start <= own.end + {max_gap} AND own.start <= other.end + {max_gap}"""
    return (
        explode_to_bins(max_gap)
        .alias("own")
        .join(explode_to_bins(0).alias("other"), F.expr(join_condition), "left_semi")
    )
