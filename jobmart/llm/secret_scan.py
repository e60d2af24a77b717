"""Secret detection that uses corpus-wide ownership counts to distinguish leaked credentials from copied examples.

A real credential belongs to one owner, even if it appears in many of that owner's repositories, whereas a value from
a tutorial appears under many unrelated owners. Candidates are therefore counted by distinct repositories and owners,
and each is assigned one of these verdicts:

``example``      found under many owners and repositories
``placeholder``  too repetitive to be real, or marked as a dummy value
``shared``       looks live and is found under a few owners, as happens with forks and mirrors
``live``         looks live and is found under a single owner
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from jobmart.llm.corpus import select_keyed_texts, map_texts, sanitize_text
from jobmart.llm.key_filter import transform_listed_rows
from jobmart.llm.secret_patterns import KINDS, find_candidates
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension

REDACTED = "[REDACTED]"
_CANDIDATES_SCHEMA = "array<struct<start: long, rank: int, end: long, secret_start: long, fingerprint: binary, looks_live: boolean>>"


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Return ``(doc_id, row, findings)``, where ``findings`` is a possibly empty array sorted by start, then kind.

    A finding has ``start``, ``end`` (code point offsets, end exclusive), ``kind``, ``verdict``, and the number of
    ``owners`` and ``repositories`` with the same value. It is an example if both counts reach their thresholds.
    For an assignment, ``start`` points to the variable name; ``secret_start`` always points to the value.
    Null owners count as one owner, an owner's null repositories count as one repository, and duplicate rows do not
    affect the counts. Texts are read once and never shuffled.
    """
    texts = select_keyed_texts(
        docs, xxhash64(owner).alias("owner"), xxhash64(repository).alias("repository")
    )
    scanned = materialize(
        map_texts(
            texts,
            lambda batch: [find_candidates(batch)],
            f"candidates {_CANDIDATES_SCHEMA}",
        )
    )
    candidates = scanned.select("row", "owner", "repository", inline("candidates"))

    # Aggregate in two stages to avoid skew from values that appear in very many repositories.
    by_owner = candidates.groupBy("fingerprint", "owner").agg(
        count_distinct("repository").alias("repositories")
    )
    ownership = by_owner.groupBy("fingerprint").agg(
        count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    verdict = (
        when(
            (col("owners") >= example_owners)
            & (col("repositories") >= example_repositories),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    kind = lit([kind.name for kind in KINDS])[col("rank")]
    sort_cols = ("start", "rank", "end", "secret_start")
    finding = struct(
        *sort_cols,
        kind.alias("kind"),
        verdict.alias("verdict"),
        "owners",
        "repositories",
    )
    findings = (
        join_dimension(candidates, ownership, "fingerprint", "inner", spread_by="row")
        .groupBy("row")
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    with_findings = scanned.select("row").join(findings, "row", "left")
    return with_findings.select(
        "row.doc_id", "row", coalesce("findings", array()).alias("findings")
    )


def is_sensitive(finding: Column) -> Column:
    """Return whether a finding may be an active credential."""
    return finding["verdict"].isin("live", "shared")


def redact_secrets(
    docs: DataFrame, scanned: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace sensitive values found by ``scan_secrets`` with ``[REDACTED]``, keeping all rows and columns of ``docs``.

    Overlapping spans are merged, and ``length_column`` is updated to the new length in code points. Other rows,
    including those with null text, are unchanged and mostly not shuffled.
    """
    sensitive_findings = F.filter("findings", is_sensitive)
    spans = sort_array(
        transform(
            sensitive_findings,
            lambda finding: array(finding["secret_start"], finding["end"]),
        )
    )
    affected_rows = materialize(
        scanned.select("row", spans.alias("spans")).where(size("spans") > 0).distinct()
    )
    redacted_text = udf(_redact_spans, "string", useArrow=True)(
        sanitize_text("document.text"), "spans"
    )
    redacted_doc = col("document").withField("text", redacted_text)
    if length_column:
        redacted_doc = redacted_doc.withField(
            length_column,
            length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    document = when(col("spans").isNull(), col("document")).otherwise(redacted_doc)
    # Rebalancing runs the redaction in its own stage, so that no task needs two Python workers at once.
    return transform_listed_rows(
        docs,
        affected_rows,
        lambda candidates: candidates.hint("rebalance").select(
            document.alias("document")
        ),
    )


def _redact_spans(text: str, spans: Sequence[Sequence[int]] | None) -> str:
    parts, cursor = [], 0
    for start, end in spans or ():
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
