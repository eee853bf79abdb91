"""Detect credentials in text and link their components, using only built-in Spark SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedgerow.llm.corpus import Corpus, let, materialize_steps, with_struct_fields
from hedgerow.storage import scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule: the leftmost non-overlapping matches of ``pattern`` that also match ``condition``."""

    kind: str
    role: str | None
    pattern: str
    condition: str = ""
    weak: bool = False
    in_addresses: bool = False
    """Whether a secret of this kind is linked to an endpoint that it overlaps."""


_ASSIGNMENT_PATTERN = r"""["']?+\x20*+[:=]\x20*+["']?+"""
_SECRET_ASSIGNMENT_PATTERN = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"
_LOGIN_NAMES = (
    "user|username|user_name|user_?id|login|account|client_?id|app_?id|key_?id"
)
_HOST_NAMES = "host|hostname|server|endpoint"
_SCHEMES = r"https?|s?ftp|ssh|s3|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb(?:\+srv)?"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"{_SECRET_ASSIGNMENT_PATTERN}{_KEY_CHARACTER}+",
        f"^{_SECRET_ASSIGNMENT_PATTERN}.{{8}}",
        in_addresses=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
    Detector(
        "short_assign",
        SECRET,
        rf"""{_SECRET_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        f"^{_SECRET_ASSIGNMENT_PATTERN}(?!{_KEY_CHARACTER}{{8}})",
        weak=True,
        in_addresses=True,
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s/:@]*+:[^\s/@]++@",
        weak=True,
        in_addresses=True,
    ),
    Detector(
        "bare_key",
        SECRET,
        "[A-Za-z0-9+/_]{24,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    Detector(
        "login",
        IDENTIFIER,
        rf"(?i:{_LOGIN_NAMES}){_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
        weak=True,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:{_HOST_NAMES}){_ASSIGNMENT_PATTERN}[A-Za-z0-9.-]{{3,}}+(?!://)(?::[0-9]+)?",
        weak=True,
    ),
    Detector(
        "url", ENDPOINT, rf"""(?:{_SCHEMES})://[^\s"'<>]*[^\s"'<>.,;:)]""", weak=True
    ),
)
# A blank line ends a scope (paragraph).
_SCOPE_END_DETECTOR = Detector("scope_end", None, r"\n[\x20\t\r]*\n")
_MATCHES_SCHEMA = """array<struct<rank: int, kind: string, role: string, weak: boolean,
                           number: int, length: int, advance: int, accepted: boolean>>"""
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"
)


@dataclass(frozen=True)
class CredentialScanner:
    """Detect identifiers, secrets and endpoints, reporting weak matches only when they are part of a credential.

    A secret is *linked* to each non-overlapping identifier and endpoint within ``reach`` characters in the
    same paragraph. A password or token is also linked to the endpoint that contains it. Matches from
    strong detectors are always reported. Matches from weak detectors are mostly harmless on their own,
    so they are reported only if linked.

    The interval join is keyed on document, paragraph and bin of ``reach`` characters, so its cost stays
    linear even for a document that contains nothing but credentials.
    """

    reach: int = 200
    detectors: tuple[Detector, ...] = DETECTORS

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a ``secrets`` column: an array of structs with ``kind``, ``start``, ``end`` and ``linked``.

        Each span covers a full match, as zero-based code point offsets with an exclusive end. Spans are
        sorted by start and then by detector order, and spans of different kinds may overlap.

        Null or empty text gives an empty array. Text is never truncated. Rows with a duplicate or
        null ``doc_id`` are scanned independently. Other columns are preserved, except that an existing
        ``secrets`` column is replaced. Empty input gives an empty result.
        """
        corpus = Corpus.of(documents)
        joined, result_col = corpus.attach(
            materialize_steps(
                documents.sparkSession, lambda: self._reported(corpus), "secrets"
            )
        )
        spans = F.coalesce(F.col(result_col)["spans"], F.array().cast(_SPANS_SCHEMA))
        return with_struct_fields(joined, F.struct(spans.alias("secrets"))).drop(
            result_col
        )

    def _reported(self, corpus: Corpus) -> DataFrame:
        matches = scratch.checkpoint(self._parts(corpus.select("text")), "parts")
        flagged = matches.join(
            self._linked(matches), ["doc", "start", "rank"], "left"
        ).fillna({"linked": False})
        ordered = "sort_array(collect_list(struct(start, rank, end, kind, linked)))"
        spans = f"transform({ordered}, p -> struct(p.kind AS kind, p.start AS start, p.end AS end, p.linked AS linked))"
        return (
            flagged.where("linked OR NOT weak")
            .groupBy("doc")
            .agg(F.expr(spans).alias("spans"))
        )

    def _parts(self, texts: DataFrame) -> DataFrame:
        """Return one row per match, with its ``start`` and ``end`` offsets and its paragraph index, ``scope``."""
        primary_matches = []
        context_matches = [_find_matches(_SCOPE_END_DETECTOR, -1)]
        for rank, detector in enumerate(self.detectors):
            needs_secret = detector.weak and detector.role != SECRET
            (context_matches if needs_secret else primary_matches).append(
                _find_matches(detector, rank)
            )

        def add_context_matches(primary: Column) -> Column:
            """Add paragraph breaks, weak identifiers and weak endpoints only for the few texts with a candidate secret."""
            has_secret = F.exists(
                primary, lambda match: match["accepted"] & (match["role"] == SECRET)
            )
            return F.when(has_secret, F.concat(primary, *context_matches)).otherwise(
                primary
            )

        all_matches = let(
            F.concat(F.array().cast(_MATCHES_SCHEMA), *primary_matches),
            add_context_matches,
        )
        matches = texts.select("doc", F.inline(all_matches)).repartition("doc")

        end = F.sum("advance").over(Window.partitionBy("doc", "rank").orderBy("number"))
        spans = (
            matches.withColumn("end", end)
            .withColumn("start", F.expr("end - length"))
            .where("accepted")
        )
        scope = F.count_if(F.col("role").isNull()).over(
            Window.partitionBy("doc").orderBy("start")
        )
        columns = "doc", "start", "end", "rank", "kind", "role", "weak"
        return spans.select(*columns, scope.alias("scope")).where("role IS NOT NULL")

    def _linked(self, matches: DataFrame) -> DataFrame:
        """Return the matches that form a pair of a secret and an identifier or endpoint within ``reach`` characters."""

        def explode_bins(margin: int, alias: str) -> DataFrame:
            bins = f"sequence(greatest(start - {margin}, 0) DIV {self.reach}, (end + {margin}) DIV {self.reach})"
            match_struct = f"struct(start, end, rank, role) AS {alias}"
            return matches.selectExpr(
                "doc", "scope", f"explode({bins}) AS stretch", match_struct
            )

        secrets = explode_bins(self.reach, "a").where(F.col("a.role") == SECRET)
        non_secrets = explode_bins(0, "b").where(F.col("b.role") != SECRET)
        pairs = secrets.join(non_secrets, ["doc", "scope", "stretch"])
        gap = F.expr("greatest(a.start - b.end, b.start - a.end)")
        overlap_flags = [d.in_addresses for d in self.detectors]
        may_overlap = F.lit(overlap_flags)[F.col("a.rank")] & (
            F.col("b.role") == ENDPOINT
        )
        linked_pairs = pairs.where((gap <= self.reach) & ((gap >= 0) | may_overlap))
        linked_matches = linked_pairs.selectExpr("doc", "inline(array(a, b))")
        return linked_matches.selectExpr(
            "doc", "start", "rank", "true AS linked"
        ).distinct()


def _find_matches(detector: Detector, rank: int) -> Column:
    """Find matches in ``text``. Spark returns no offsets, so ``advance`` is the distance between consecutive match ends."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.role).cast("string").alias("role"),
                F.lit(detector.weak).alias("weak"),
                index.alias("number"),
                F.length(match).alias("length"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                match.rlike(detector.condition).alias("accepted"),
            )

        return F.transform(matches, to_struct)

    def locate_matches(matches: Column) -> Column:
        any_accepted = F.exists(matches, lambda match: match.rlike(detector.condition))
        match_structs = let(
            F.split("text", detector.pattern),
            lambda gaps: build_match_structs(matches, gaps),
        )
        return F.when(any_accepted, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), locate_matches)
