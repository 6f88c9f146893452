"""Monitor pod warnings and inspection model latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, regexp_extract, when

from sightline.operators.measures import total
from sightline.operators.percentiles import estimated_percentiles, exact_percentiles
from sightline.plans.logs.replies import parse_service_replies
from sightline.sources.store import Store
from sightline.sources.tables import read_table

ALERT_RESOURCE = "k8s_pod"
ALERT_SEVERITY = "WARNING"
LATENCY_PERCENTILES = (75, 90, 95, 99)

# A number followed by a one-character unit.
LATENCY_PATTERN = r"(?s)\A([0-9]+(?:\.[0-9]+)?).\z"


def pod_warnings(logs: DataFrame) -> DataFrame:
    """Filter batch or streaming logs to pod warnings, without deduplicating."""
    warnings = logs.filter(
        (col("resource.type") == ALERT_RESOURCE) & (col("severity") == ALERT_SEVERITY)
    )
    return warnings.select(
        "entry_id", "logged_at", col("resource.name").alias("pod"), "body"
    )


def inspection_latencies(logs: DataFrame) -> DataFrame:
    """Return one row per inspection call with its server, date and ``latency`` (in the reply's unit, or null)."""
    latency_str = regexp_extract("reply.predictionLatency", LATENCY_PATTERN, 1)
    calls = parse_service_replies(logs, "inspect").select(
        "entry_id",
        col("resource.name").alias("server"),
        col("logged_at").cast("date").alias("log_date"),
        latency_str.try_cast("double").alias("latency"),
    )
    return calls.groupBy("entry_id", "server", "log_date").agg(
        F.max("latency").alias("latency")
    )


def pod_warning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated pod warnings, and write them if ``output_dir`` is set."""
    warnings = pod_warnings(read_table(spark, data_dir, "service_logs")).distinct()
    return (
        Store(spark, output_dir)["pod_warnings"].replace(warnings)
        if output_dir
        else warnings
    )


def latency_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exact latency percentiles per server and overall as JSON, and count the replies without a latency."""
    store = Store(spark, output_dir)
    latencies = inspection_latencies(read_table(spark, data_dir, "service_logs"))
    calls = store["inspection_latencies"].replace(latencies)
    scope = col("scope")
    scoped_calls = calls.withColumn("scope", explode(lit(["server", "all"])))
    scoped_calls = scoped_calls.withColumn(
        "server", when(scope == "server", col("server"))
    )
    percentiles = exact_percentiles(
        scoped_calls, ["scope", "server"], "latency", LATENCY_PERCENTILES
    )
    coverage = calls.agg(
        count("*").alias("replies"),
        total(col("latency").isNull().cast("int")).alias("without_latency"),
    )
    report, _ = store.save_json(
        latency_report=percentiles.withColumnRenamed("count", "requests"),
        latency_coverage=coverage,
    )
    return report


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles, for logs too large to sort."""
    calls = inspection_latencies(read_table(spark, data_dir, "service_logs"))
    percentiles = estimated_percentiles(
        calls, ["log_date"], "latency", LATENCY_PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "requests")
