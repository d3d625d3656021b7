"""Secret detection and masking using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
reported on their own. Weak matches, such as a short password or a user name, are reported only when
an interval join finds a complementary part nearby in the same scope. A scope ends at a blank line,
a ``---`` line or a ``[section]`` heading. Only offsets are shuffled, never secrets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.frames import ROW_COLUMN, pack_and_join, text_column, unpack_columns
from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Part:
    """A detection rule for one part of a credential.

    ``pattern`` is a Java regex that must not match the empty string. Its first group captures the
    value and must end the match. Matches with a value shorter than ``min_length`` are dropped. If
    ``needs`` is set, the part is weak: it is reported only near a part with one of those roles, and
    its span covers only the value.

    The last two fields are performance-only prefilters. Every match must contain one of the literal
    ``marks``, if given. ``probe`` is a cheaper regex that must match every text with a valid match.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    marks: tuple[str, ...] = ()
    probe: str | None = None

    def may_be_in(self, text: Column) -> Column:
        """Build a prefilter with no false negatives. ``marks`` are checked without decoding."""
        has_match = text.rlike(self.probe or self.pattern)
        return (
            reduce(or_, map(text.contains, self.marks)) & has_match
            if self.marks
            else has_match
        )


def _assignment_pattern(names: str, value: str) -> str:
    """Build a ``name = value`` regex that starts at the separator, which is much faster to find."""
    return rf"""[:=](?<=(?<![A-Za-z])(?i:{names})["']?\x20{{0,16}}[:=])\x20*+["']?({value})"""


_SIGNS, _URL = (":", "="), ("://",)
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNED = "[A-Za-z0-9+/_.=-]"
_VALUE = r"""[^\s"',;\[<{$*][^\s"',;]*"""
_URL_CREDENTIAL_CHAR = r"""[^\s/:@"'<>\[]"""
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*{char_class})" for char_class in ("[0-9]", "[a-z]", "[A-Z]")
)

STRONG_PATTERNS = (
    Part(
        "assign",
        SECRET,
        rf"""{_SECRET_NAME}["']?\x20*[:=]\x20*["']?({_ASSIGNED}+)""",
        min_length=12,
        marks=_SIGNS,
        probe=rf"""[:=](?<=(?:{_SECRET_NAME}|["'\x20])[:=])\x20*+["']?{_ASSIGNED}{{12}}""",
    ),
    Part("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", marks=("AKIA",)),
    Part("hex", SECRET, "([0-9a-f]{16,})"),
)
WEAK_PATTERNS = (
    Part(
        "password",
        SECRET,
        _assignment_pattern(
            "password|passwd|passphrase|pass|pwd|secret|token|api_?key", _VALUE
        ),
        min_length=4,
        needs=(IDENTIFIER, ENDPOINT),
        marks=_SIGNS,
    ),
    Part(
        "key",
        SECRET,
        f"(?<!{_BASE64}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}{{24,}}=*)",
        needs=(IDENTIFIER,),
    ),
    Part(
        "url_password",
        SECRET,
        f"://{_URL_CREDENTIAL_CHAR}*+:({_URL_CREDENTIAL_CHAR}++)(?=@)",
        needs=(ENDPOINT,),
    ),
    Part(
        "account",
        IDENTIFIER,
        _assignment_pattern(
            "user|user_?name|uid|login|(?:user|client|app|key|account)_?s?id", _VALUE
        ),
        needs=(SECRET,),
        marks=_SIGNS,
    ),
    Part(
        "url_user",
        IDENTIFIER,
        f"://({_URL_CREDENTIAL_CHAR}++)(?=:{_URL_CREDENTIAL_CHAR}++@)",
        needs=(SECRET,),
        marks=_URL,
    ),
    Part(
        "host",
        ENDPOINT,
        _assignment_pattern(
            "host|hostname|server|endpoint", r"[\w.-]++(?!://)(?::\d+)?"
        ),
        needs=(SECRET,),
        marks=_SIGNS,
    ),
    Part(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::\d+)?)",
        needs=(SECRET,),
        marks=_URL,
    ),
)
DEFAULT_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

_SCOPE_END = Part(
    "scope", "scope", r"(\n)(?=[\x20\t\r]*+\n|---|\[[\w .-]++\][\x20\r]*+\n)"
)


def find_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    parts: Sequence[Part] = DEFAULT_PATTERNS,
    reach: int = 256,
) -> DataFrame:
    """Add a ``secrets`` array of the spans in each full text, sorted by start, then ``parts`` order.

    A span has ``kind``, ``role``, ``start``, ``value_start`` and ``end``. Offsets are zero-based
    code points, and ``end`` is exclusive. For a weak part, ``partner`` is the start of the nearest
    complementary part within ``reach`` characters. Matches of the same kind are leftmost and
    non-overlapping; matches of different kinds may overlap.

    A null or empty text yields an empty array. Ids may be null or duplicated: every row gets the
    spans of its own text. ``documents`` is scanned twice, so it should be materialised.
    """
    span = F.struct("kind", "role", "start", "value_start", "end", "partner").alias(
        "span"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "part", span)))
    spans = _find_confirmed_spans(documents, key, text, parts, reach)
    spans_by_document = aggregate(spans, ["document"], secrets=sorted_spans["span"])
    joined = pack_and_join(
        documents, spans_by_document, document=_document_key(key, text)
    )
    return unpack_columns(joined, {"secrets": F.coalesce("secrets", F.array())})


def mask_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    parts: Sequence[Part] = DEFAULT_PATTERNS,
    reach: int = 256,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret and identifier reported by ``find_secrets`` with ``mask``.

    Overlapping values share one mask. Setting names, endpoints and all other text are preserved.
    Nulls and texts without secrets are returned unchanged.
    """
    spans = _find_confirmed_spans(documents, key, text, parts, reach).filter(
        F.col("role") != ENDPOINT
    )
    span_window = Window.partitionBy("document").orderBy("value_start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_mask = F.isnull("covered") | (F.col("value_start") > F.col("covered"))
    preceding_gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"),
        F.col("value_start").alias("end"),
    )
    unmasked_ranges = aggregate(
        spans.withColumn("covered", prev_max_end),
        ["document"],
        clear=F.sort_array(F.collect_list(F.when(starts_new_mask, preceding_gap))),
        rest=F.max("end"),
    )

    def build_masked_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_pos = (4 * start + 1).cast("int")
            n_bytes = (4 * (end - start)).cast("int")
            # Decoding strips one byte-order mark, so prepend one to preserve any in the text.
            with_bom = F.concat(
                F.unhex(F.lit("0000FEFF")), F.substring(utf32_bytes, byte_pos, n_bytes)
            )
            return F.decode(with_bom, "UTF-32")

        segments = F.transform(
            "clear", lambda gap: decode_slice(gap["start"], gap["end"])
        )
        return F.concat_ws(
            mask, segments, decode_slice(F.col("rest"), F.length(utf32_bytes) / 4)
        )

    # UTF-32 is fixed-width, so slicing does not have to scan the text from the start.
    original = F.col(ROW_COLUMN)[text]
    masked = _let(F.encode(F.make_valid_utf8(original), "UTF-32"), build_masked_text)
    joined = pack_and_join(
        documents, unmasked_ranges, document=_document_key(key, text)
    )
    return unpack_columns(
        joined, {text: F.when(F.isnull("rest"), original).otherwise(masked)}
    )


def _find_confirmed_spans(
    documents: DataFrame, key: str, text: str, parts: Sequence[Part], reach: int
) -> DataFrame:
    """Return one row per strong candidate and per weak candidate with a complementary match."""
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates = stage_to_parquet(
        _find_candidates(documents, key, text, parts), "secret-candidates"
    )

    def to_bin(position: Column) -> Column:
        return F.floor(position / reach)

    # Span boundaries per bin are bounded, so the join stays linear even for a text full of matches.
    start, end = F.col("start"), F.col("end")
    bins = F.array_distinct(F.array(to_bin(start), to_bin(end)))
    nearby_bins = F.array_distinct(
        F.flatten(F.transform(bins, lambda b: F.sequence(b - 1, b + 1)))
    )
    is_weak = F.size("needs") > 0
    weak_spans = candidates.filter(is_weak).withColumn("bin", F.explode(bins))
    other = F.struct("role", "start", "end").alias("other")
    other_spans = candidates.select(
        "document", "scope", F.explode(nearby_bins).alias("bin"), other
    )

    gap = F.greatest(F.col("other.start") - end, start - F.col("other.end"))
    is_partner = F.array_contains("needs", F.col("other.role")) & gap.between(0, reach)
    pairs = weak_spans.join(other_spans, ["document", "scope", "bin"]).filter(
        is_partner
    )
    nearest_start = F.min(F.struct(gap, F.col("other.start").alias("start")))["start"]
    confirmed_weak = aggregate(pairs, candidates.columns, partner=nearest_start)
    return candidates.filter(~is_weak).unionByName(
        confirmed_weak, allowMissingColumns=True
    )


def _find_candidates(
    documents: DataFrame, key: str, text: str, parts: Sequence[Part]
) -> DataFrame:
    """Return the matches that meet ``min_length``, with their offsets and scope index."""
    # Filter on the raw column; otherwise Spark would repeat UTF-8 validation for every pattern.
    prefiltered = documents.filter(
        _may_contain_secret(column_named(text).cast("string"), parts)
    )
    texts = prefiltered.select(
        _document_key(key, text).alias("document"), text_column(text).alias("text")
    )
    rules = [*parts, _SCOPE_END]
    matches = F.concat(
        *[_extract_matches(index, rule) for index, rule in enumerate(rules)]
    )
    match_rows = (
        texts.select("document", matches.alias("matches"))
        .dropDuplicates(["document"])
        .select("document", F.inline("matches"))
    )

    def get_rule_attr(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in rules])[F.col("part")]

    required_roles = F.array(
        *[F.lit(list(rule.needs)).cast("array<string>") for rule in rules]
    )
    is_weak = F.size("needs") > 0
    document_window = Window.partitionBy("document")
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("document", "part").orderBy("number")
    )
    spans = (
        match_rows.withColumns({"end": end, "needs": required_roles[F.col("part")]})
        .filter(F.col("value_length") >= get_rule_attr("min_length"))
        .withColumns({"kind": get_rule_attr("kind"), "role": get_rule_attr("role")})
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .withColumn(
            "start",
            F.when(is_weak, F.col("value_start")).otherwise(
                F.col("end") - F.col("length")
            ),
        )
    )
    running_window = document_window.orderBy("start")
    is_scope_end = F.col("part") == len(parts)
    max_strong_end = F.max(F.when(~is_weak, F.col("end")).otherwise(0)).over(
        running_window
    )
    return (
        spans.withColumns(
            {
                "scope": F.count_if(is_scope_end).over(running_window),
                "known": max_strong_end,
            }
        )
        # Drop weak matches contained in a strong match to avoid duplicate findings.
        .filter(~is_scope_end & ~(is_weak & (F.col("end") <= F.col("known")))).select(
            "document",
            "scope",
            "part",
            "kind",
            "role",
            "needs",
            "start",
            "value_start",
            "end",
        )
    )


def _may_contain_secret(text: Column, parts: Sequence[Part]) -> Column:
    """Prefilter for a strong match or a possible weak pair, so most texts skip the full search."""

    def any_match(rules: list[Part]) -> Column:
        return reduce(or_, [part.may_be_in(text) for part in rules], F.lit(False))

    weak_parts = [part for part in parts if part.needs]
    # Weak secrets are the most expensive to match, and usually require a part with another role.
    prefilter_parts = [
        part for part in weak_parts if part.role != SECRET or SECRET in part.needs
    ]
    return any_match([part for part in parts if not part.needs] + prefilter_parts)


def _extract_matches(part_index: int, part: Part) -> Column:
    """Return each match's length, value length and gap from the previous match."""

    def measure_matches(values: Column) -> Column:
        full_matches = F.regexp_extract_all("text", F.lit(part.pattern), 0).alias(
            "whole"
        )
        gaps = F.slice(F.split("text", part.pattern), 1, F.size(values)).alias("gap")
        match_structs = F.transform(
            F.arrays_zip(gaps, full_matches),
            lambda match, i: F.struct(
                F.lit(part_index).alias("part"),
                i.alias("number"),
                F.length(match["gap"]).alias("gap"),
                F.length(match["whole"]).alias("length"),
                F.length(values[i]).alias("value_length"),
            ),
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return _let(F.regexp_extract_all("text", F.lit(part.pattern), 1), measure_matches)


def _document_key(key: str, text: str) -> Column:
    return F.struct(
        column_named(key).alias("key"), F.xxhash64(column_named(text)).alias("text")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
