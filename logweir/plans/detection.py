"""Traffic scoring, plus evaluation, explanation and maintenance of the pretrained decision tree."""

from pyspark.sql import DataFrame, SparkSession

from logweir.detection import evaluation, reports, scoring, upkeep
from logweir.detection.bayes import train_naive_bayes
from logweir.detection.features import FEATURE_SOURCES, TIMELESS_FEATURES
from logweir.detection.growing import train_tree
from logweir.detection.tree import Tree
from logweir.jobs import detection, retraining
from logweir.plans import sql
from logweir.plans.settings import HOURLY_CUTOFFS, OWN_AGENT
from logweir.sources.replay import Replay
from logweir.sources.results import MALICIOUS, ResultTable
from logweir.sources.tables import DatasetReader
from logweir.storage import create_workspace
from logweir.streaming.runs import Run
from logweir.streaming.sinks import ParquetSink

SCORE_REQUESTS_SQL = (
    f"SELECT access_id, leaf_id, probability, flag AS malicious FROM {sql.scored()}"
)


def score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the pretrained tree and return its leaf, probability and malicious flag."""
    return _score_recorded_requests(spark, sf_dir).select(
        "access_id", "leaf_id", "probability", "malicious"
    )


MALICIOUS_COUNTS_SQL = f"SELECT * FROM {sql.malicious()}"


def malicious_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and flagged requests per window."""
    return scoring.malicious_counts(_score_recorded_requests(spark, sf_dir))


MALICIOUS_ACCESS_JOB_SQL = sql.upserted(sql.malicious(), "malicious", "window_end_ms")


def malicious_access_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stream and upsert per-window counts into a copy of the stored malicious table."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "malicious")
    table = ResultTable(workspace / "table", MALICIOUS).upsert(
        reader.results("malicious")
    )
    with Run(workspace / "checkpoint") as run:
        detection.malicious_access_job(
            run, reader.stream("access_events"), reader.tree(), table
        )
    return table.read()


FLAGGED_BURSTS_STREAM_SQL = f"""
    WITH pauses AS (
        SELECT ip, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY ip ORDER BY ts_ms) > 30000 AS after_pause
        FROM {sql.scored()} WHERE flag = 1 AND ip IS NOT NULL AND ts_ms IS NOT NULL)
    SELECT ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS flagged
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY ts_ms) AS burst FROM pauses)
    GROUP BY ip, burst HAVING flagged >= 5"""


def flagged_bursts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert per burst of flagged requests from the same IP address."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "bursts")
    alert_sink = ParquetSink(workspace / "alerts")
    with Run(workspace / "checkpoint") as run:
        detection.alert_on_bursts(
            run, reader.stream("access_events"), reader.tree(), alert_sink
        )
    return alert_sink.read()


BAYES_SCORE_STREAM_SQL = f"""
    SELECT access_id, probability, (probability > 0.5)::INT AS malicious FROM access_events
    LEFT JOIN {sql.bayes_probability("labelled_requests", "access_events", "access_id")} USING (access_id)"""


def bayes_score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stream with naive Bayes as a cross-check on the decision tree."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "bayes-scores")
    model = evaluation.persist_model(
        train_naive_bayes(reader.read("labelled_requests")), workspace / "model"
    )
    score_sink = ParquetSink(workspace / "scores")
    with Run(workspace / "checkpoint") as run:
        detection.score_with_bayes(
            run, reader.stream("access_events"), model, score_sink, ["access_id"]
        )
    return score_sink.read()


def rolling_retrain_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flagged requests per window, retraining the tree after each hourly batch to score the next one."""
    reader = DatasetReader(spark, sf_dir)
    workspace = create_workspace(spark, "retrain")
    initial_tree = train_tree(reader.read("labelled_requests"), TIMELESS_FEATURES)
    access = reader.read("access_events").select(
        "arrived_at", "request_id", *FEATURE_SOURCES
    )
    replay = Replay(workspace, HOURLY_CUTOFFS, access=access)
    table = ResultTable(workspace / "table", retraining.RETRAINED_COUNTS)
    for run in replay:
        with run:
            retraining.score_and_retrain(
                run, replay.stream("access"), initial_tree, table, OWN_AGENT
            )
    return table.read().drop("window_date", "last_batch")


RULE_VS_TREE_SQL = f"""
    SELECT {sql.HOUR_START} AS hour_start_ms, {sql.risk()} AS risk_score, count(*) AS requests,
        count(*) FILTER (flag = 1) AS flagged, count(*) FILTER (flag IS NULL) AS unscored, avg(flag) AS flagged_share
    FROM {sql.scored()} WHERE ts_ms IS NOT NULL GROUP BY ALL"""


def rule_vs_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the tree's predictions with the labelling rule's risk scores for each hour."""
    return reports.compare_rule_and_tree(
        _score_recorded_requests(spark, sf_dir), OWN_AGENT
    )


FLAGGED_SOURCES_SQL = f"""
    WITH events AS (
        SELECT *, count(*) OVER (PARTITION BY ip) AS requests,
            count(user_agent) OVER (PARTITION BY ip, flag, user_agent) AS uses
        FROM {sql.scored()} WHERE ip IS NOT NULL)
    SELECT ip, requests, count(*) AS flagged, flagged / requests AS flagged_share, min(ts_ms) AS first_ms,
        max(ts_ms) AS last_ms, count(DISTINCT url_path) AS flagged_paths,
        first(user_agent ORDER BY uses DESC, user_agent) AS top_agent
    FROM events WHERE flag = 1 GROUP BY ip, requests"""


def flagged_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize flagged requests by source IP to help distinguish scanners from busy gateways."""
    return reports.summarize_flagged_sources(_score_recorded_requests(spark, sf_dir))


PREFIX_CODE_COLLISIONS_SQL = f"""
    WITH texts AS (
        SELECT source_column, text, count(*) AS uses, unnest([3, 4]) AS code_width
        FROM (UNPIVOT access_events ON http_method, user_agent INTO NAME source_column VALUE text)
        GROUP BY source_column, text)
    SELECT source_column, code_width, {sql.code("text", "code_width")} AS prefix_code, count(*) AS texts,
        sum(uses)::BIGINT AS requests, first(text ORDER BY uses DESC, text) AS top_text
    FROM texts GROUP BY ALL HAVING count(*) > 1"""


def prefix_code_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find HTTP methods and user agents that the models cannot distinguish because their prefix codes collide."""
    return reports.prefix_code_collisions(
        DatasetReader(spark, sf_dir).read("access_events")
    )


def _feature_shares_sql(table_name: str) -> str:
    return f"""(
        SELECT feature, feature_value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
        FROM (
            SELECT unnest(['http_code', 'method_code', 'agent_code']) AS feature,
                unnest([http_code, {sql.code("http_method", 3)}, {sql.code("user_agent", 3)}]) AS feature_value
            FROM {table_name})
        WHERE feature_value IS NOT NULL GROUP BY feature, feature_value)"""


FEATURE_DRIFT_SQL = f"""
    SELECT feature, feature_value, coalesce(t.share, 0) AS train_share, coalesce(l.share, 0) AS live_share,
        sum(abs(train_share - live_share)) OVER (PARTITION BY feature) / 2 AS drift
    FROM {_feature_shares_sql("labelled_requests")} AS t
    FULL JOIN {_feature_shares_sql("access_events")} AS l USING (feature, feature_value)"""


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between the training set and live traffic."""
    reader = DatasetReader(spark, sf_dir)
    return reports.feature_drift(
        reader.read("labelled_requests"), reader.read("access_events")
    )


EVALUATE_SUPPLIED_TREE_SQL = f"""
    SELECT count(*) FILTER (flag IS NULL) AS unscored,
        count(*) FILTER (flag = 1 AND malicious = 1) AS true_pos,
        count(*) FILTER (flag = 1 AND malicious = 0) AS false_pos,
        count(*) FILTER (flag = 0 AND malicious = 0) AS true_neg,
        count(*) FILTER (flag = 0 AND malicious = 1) AS false_neg,
        count(*) FILTER (flag = 1) AS positives, avg((flag = malicious)::INT) AS accuracy,
        avg(1 - malicious) FILTER (flag IS NOT NULL) AS baseline_accuracy
    FROM {sql.scored("labelled_requests")}"""


def evaluate_supplied_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pretrained tree's confusion matrix, predicted positives and accuracy on the labelled set."""
    return evaluation.confusion_matrix(
        scoring.predict(*_load_samples_and_tree(spark, sf_dir))
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH trials AS (
        SELECT *, 100 * count1 > threshold_pct * (count0 + count1) AS flags
        FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM {sql.scored("labelled_requests")}))
    SELECT threshold_pct, count(*) FILTER (flags) AS flagged, count(*) FILTER (flags AND malicious = 1) AS true_pos,
        avg(malicious) FILTER (flags) AS flag_precision, avg(flags::INT) FILTER (malicious = 1) AS flag_recall,
        avg(flags::INT) FILTER (malicious = 0) AS false_alarm_rate
    FROM trials GROUP BY ALL"""


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pretrained tree's precision and recall at each classification threshold."""
    return evaluation.threshold_sweep(*_load_samples_and_tree(spark, sf_dir))


# Pair each node with itself and with each of its ancestors.
_ANCESTRY_CTE = """ancestry AS (
        SELECT node_id AS below, node_id, parent_id FROM tree_nodes
        UNION ALL
        SELECT below, n.node_id, n.parent_id FROM ancestry AS a JOIN tree_nodes AS n ON n.node_id = a.parent_id)"""

REFRESH_TREE_COUNTS_SQL = f"""
    WITH RECURSIVE {_ANCESTRY_CTE}
    SELECT node_id, (SELECT count(*) - 1 FROM ancestry WHERE below = a.node_id)::INT AS tree_depth,
        count(*) FILTER (malicious = 0) AS seen0, count(*) FILTER (malicious = 1) AS seen1,
        avg(malicious) AS probability
    FROM ancestry AS a LEFT JOIN {sql.scored("labelled_requests")} ON leaf_id = below GROUP BY node_id"""


def refresh_tree_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the class counts at every node of the pretrained tree from the labelled set."""
    return upkeep.refresh_counts(*_load_samples_and_tree(spark, sf_dir))


def prune_supplied_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune the pretrained tree without reducing accuracy on the labelled set, and save it."""
    report, pruned_tree = upkeep.prune(*_load_samples_and_tree(spark, sf_dir))
    pruned_tree.save(create_workspace(spark, "pruned-tree"))
    return report


EXPLAIN_FLAGS_SQL = f"""
    WITH RECURSIVE {_ANCESTRY_CTE}
    SELECT leaf_id, tried.feature, max(tried.threshold) FILTER (tried.node_id <> taken.node_id) AS greater_than,
        min(tried.threshold) FILTER (tried.node_id = taken.node_id) AS at_most, requests
    FROM (SELECT leaf_id, count(*) AS requests FROM {sql.scored()} WHERE flag = 1 GROUP BY ALL)
    JOIN ancestry ON below = leaf_id
    JOIN tree_nodes AS taken USING (node_id)
    JOIN tree_nodes AS tried ON tried.parent_id = taken.parent_id AND tried.child_order <= taken.child_order
    WHERE tried.feature <> 'always' GROUP BY ALL"""


def explain_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature ranges along the decision path of each leaf that flags requests."""
    reader = DatasetReader(spark, sf_dir)
    return upkeep.explain_flags(reader.read("access_events"), reader.tree())


def _score_recorded_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    reader = DatasetReader(spark, sf_dir)
    return scoring.score_requests(reader.read("access_events"), reader.tree())


def _load_samples_and_tree(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Tree]:
    reader = DatasetReader(spark, sf_dir)
    return reader.read("labelled_requests"), reader.tree()
