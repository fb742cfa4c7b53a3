"""Semantic data quality: plausibility checks on text with a pluggable judge.

A judge maps a row to ``struct<ok: boolean, issue: string>``. The default judges are
deterministic column expressions (patterns, a table of implausible cause and line
pairs, text containment), so they run inside whole-stage code generation. A model-backed
judge can be plugged in as a ``mapInPandas`` function over the same sample. Checks are
advisory: flagged rows are reported, never removed. A false or NULL verdict flags a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerflow.functions.columns import ratio_half_up
from ledgerflow.functions.sampling import sample_rows
from ledgerflow.schemas import DQ_SEMANTIC_RESULT
from ledgerflow.sources.tables import align_to_schema, union_all

Judge = Callable[[DataFrame], DataFrame]
"""A judge adds a ``_verdict`` struct column (ok, issue) to the frame it is given."""


def column_judge(ok: Column, issue: str) -> Judge:
    """A judge from a boolean Column; ``issue`` is reported for rows that are not ok."""
    def judge(df: DataFrame) -> DataFrame:
        return df.withColumn("_verdict", F.struct(
            ok.alias("ok"), F.when(ok, F.lit("")).otherwise(F.lit(issue)).alias("issue")))
    return judge


def pandas_judge(score: Callable) -> Judge:
    """A judge from a function over pandas batches, for model-backed verdicts.

    ``score(batch) -> (ok, issue)`` receives each Arrow batch of the sampled rows as a
    pandas DataFrame and returns two sequences aligned with it. It runs inside the tasks
    via ``mapInPandas``, so a model is called once per batch, not once per row.
    """
    def judge(df: DataFrame) -> DataFrame:
        schema = StructType(df.schema.fields + [StructField("_ok", BooleanType()),
                                                StructField("_issue", StringType())])

        def run(batches):
            for batch in batches:
                ok, issue = score(batch)
                yield batch.assign(_ok=list(ok), _issue=list(issue))
        return (df.mapInPandas(run, schema)
                .withColumn("_verdict", F.struct(F.col("_ok").alias("ok"),
                                                 F.col("_issue").alias("issue")))
                .drop("_ok", "_issue"))
    return judge


# Names that are tests, placeholders or keyboard noise rather than a person or company.
PLACEHOLDER_NAME = (
    r"(?i)^\s*$|^(test|dummy|sample|placeholder|unknown|none|null|n/?a|tbd|tba|xxx+|asdf\w*|qwerty)"
    r"(\s|$|\P{L})|\b(test account|unknown insured|asdfgh|qwerty)\b|^[^\p{L}]*$|(?<letter>.)\k<letter>{3,}"
)


def legal_name_judge() -> Judge:
    name = F.trim(F.col("legal_name"))
    return column_judge(~F.coalesce(name.rlike(PLACEHOLDER_NAME), F.lit(True)),
                        "test, placeholder or gibberish name")


# Causes of loss that are clearly inconsistent with a line of business; every pair not
# listed is treated as plausible.
IMPLAUSIBLE_CAUSES = {
    "Cyber": ("Hull Damage", "Cargo Loss", "Flood", "Windstorm"),
    "D&O": ("Hull Damage", "Cargo Loss", "Flood", "Windstorm", "Fire", "Theft"),
    "Political Risk": ("Hull Damage", "Professional Negligence", "Product Recall"),
    "Aviation": ("Product Recall", "Professional Negligence", "Flood"),
    "Marine": ("Professional Negligence", "Cyber Breach"),
    "Property": ("Professional Negligence", "Hull Damage"),
    "Energy": ("Professional Negligence",),
    "Casualty": ("Hull Damage", "Windstorm", "Flood"),
}


def implausible_pairs(spark: SparkSession) -> DataFrame:
    rows = [(lob, cause) for lob, causes in IMPLAUSIBLE_CAUSES.items() for cause in causes]
    return spark.createDataFrame(rows, "line_of_business string, cause_of_loss string")


def cause_line_judge(spark: SparkSession) -> Judge:
    """Flags causes implausible for the line; the pair table is a fixed, tiny literal, so
    it is broadcast."""
    pairs = F.broadcast(implausible_pairs(spark).withColumn("_bad", F.lit(True)))

    def judge(df: DataFrame) -> DataFrame:
        joined = df.join(pairs, ["line_of_business", "cause_of_loss"], "left")
        ok = F.col("_bad").isNull() & F.col("cause_of_loss").isNotNull()
        return column_judge(ok, "cause of loss implausible for the line of business")(joined) \
            .drop("_bad")
    return judge


def description_cause_judge() -> Judge:
    """A notice agrees with the claim when its text names the claim's cause of loss."""
    ok = F.lower(F.col("description")).contains(F.lower(F.col("claim_cause_of_loss")))
    return column_judge(ok, "description does not name the recorded cause of loss")


@dataclass(frozen=True)
class SemanticCheck:
    entity: str
    check_name: str
    check_type: str
    key: str
    text_columns: tuple[str, ...]
    severity: str
    description: str


def semantic_check(df: DataFrame, check: SemanticCheck, judge: Judge, judge_name: str,
                   run_id: str, n: int | None = 200,
                   seed: str = "42") -> tuple[DataFrame, DataFrame]:
    """Judges a repeatable sample of at most ``n`` rows, or every row if ``n`` is None.

    Returns (flagged rows with issue, run id and check name; one metrics row).
    """
    sampled = df if n is None else sample_rows(df, check.key, n, seed).drop("sample_rank")
    judged = judge(sampled)
    flag = ~F.coalesce(F.col("_verdict.ok"), F.lit(False))
    flagged = judged.filter(flag).select(
        *[c for c in sampled.columns], F.col("_verdict.issue").alias("_dq_ai_issue"),
        F.lit(run_id).alias("_dq_ai_run_id"), F.lit(check.check_name).alias("_dq_ai_check"))
    metrics = judged.agg(
        F.count(F.lit(1)).alias("rows_evaluated"), F.count_if(flag).alias("rows_flagged"))
    metrics = metrics.select(
        F.lit(run_id).alias("dq_run_id"), F.lit("organized").alias("layer"),
        F.lit(check.entity).alias("entity"), F.lit(check.check_name).alias("check_name"),
        F.lit(check.check_type).alias("check_type"), F.lit(judge_name).alias("model"),
        F.lit(",".join(check.text_columns)).alias("text_columns"),
        "rows_evaluated", "rows_flagged",
        F.coalesce(ratio_half_up("rows_flagged", "rows_evaluated", 6, scale=0), F.lit(0.0))
        .alias("flag_rate"),
        F.lit(check.severity).alias("severity"), F.lit(n).cast("bigint").alias("sample_rows"),
        F.lit(check.description).alias("description"),
        F.lit(datetime.now()).cast("timestamp").alias("checked_at"),
        F.lit(None).cast("string").alias("error"),
    )
    return flagged, align_to_schema(metrics, DQ_SEMANTIC_RESULT)


LEGAL_NAME_CHECK = SemanticCheck(
    "party", "legal_name_plausibility", "PLAUSIBILITY", "party_id", ("legal_name",), "MEDIUM",
    "legal name is a plausible person or organisation name")
CAUSE_LINE_CHECK = SemanticCheck(
    "claim", "cause_vs_line", "CONSISTENCY", "claim_id", ("cause_of_loss", "line_of_business"),
    "MEDIUM", "cause of loss is plausible for the line of business")
DESCRIPTION_CHECK = SemanticCheck(
    "fnol", "description_vs_cause", "CONSISTENCY", "fnol_id", ("description", "cause_of_loss"),
    "LOW", "notice text agrees with the claim's cause of loss")


def notices_with_cause(fnol: DataFrame, claim: DataFrame) -> DataFrame:
    """Notices with their claim's cause of loss (NULL when the claim is unknown)."""
    causes = claim.select("claim_id", F.col("cause_of_loss").alias("claim_cause_of_loss"))
    return fnol.join(causes, "claim_id", "left")


def error_metrics(spark: SparkSession, check: SemanticCheck, judge_name: str, run_id: str,
                  n: int, error: str) -> DataFrame:
    """A metrics row recording that a check failed to run; other checks still run."""
    row = [(run_id, "organized", check.entity, check.check_name, check.check_type, judge_name,
            ",".join(check.text_columns), None, None, None, check.severity, n,
            check.description, datetime.now(), error)]
    return spark.createDataFrame(row, DQ_SEMANTIC_RESULT)


def semantic_metrics(spark: SparkSession, checks, run_id: str, n: int = 200,
                     publish: Callable[[SemanticCheck, DataFrame], None] | None = None,
                     enabled: bool = True) -> DataFrame:
    """Runs each (check, frame, judge, judge name); returns one metrics row per check.

    ``publish`` writes the rows that a check flagged. A check that fails, while it is planned or
    while it runs, is recorded with its error; the others still run. When disabled nothing is
    judged and the metrics are empty.
    """
    metrics = [spark.createDataFrame([], DQ_SEMANTIC_RESULT)]
    for check, df, judge, name in checks if enabled else ():
        try:
            flagged, row = semantic_check(df, check, judge, name, run_id, n)
            if publish is not None:
                publish(check, flagged)
            metrics.append(spark.createDataFrame(row.collect(), DQ_SEMANTIC_RESULT))
        except Exception as err:  # one failing check must not stop the others
            metrics.append(error_metrics(spark, check, name, run_id, n, str(err)))
    return union_all(metrics)
