"""Run-history analytics over the daily batch's task-run log.

The log holds one record per task attempt. Marts here summarise successful
runs per dataset size, recommend parallelism, forecast durations, size tasks
and walk the batch's task graph, always for all runs at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions import iso_timestamp, safe_ratio
from campaignlake.operators.pipeline_graph import EXPECTED_SECONDS, TASKS, longest_paths, task_levels
from campaignlake.operators.runlog import latest_records, normalized_latest, recent_order, task_prefix

STAGE_COLUMNS = ("extract_time_sec", "transform_time_sec", "load_time_sec")


def _log(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["etl_task_metrics"]


def latest_task_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One raw record per run and task: the latest attempt by metric id, then logged line."""
    return latest_records(_log(tables)).select("dag_run_id", "task_id", "metric_id", "source_file", "line_no", "status")


def normalize_task_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The typed 35-column run-metrics table built from the latest records."""
    return normalized_latest(_log(tables))


def etl_metrics_aggregation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Successful task runs per dataset size: stage-time mean/min/max and mean measures.

    CPU and RAM take the measured value where present, else the plain one,
    averaged as stored (percent and fraction values are not rescaled).
    """
    return aggregate_run_metrics(normalized_latest(_log(tables)))


def aggregate_run_metrics(metrics: DataFrame) -> DataFrame:
    """``etl_metrics_aggregation`` over an already typed run-metrics table."""
    m = metrics.where(F.col("status") == "success")
    stats = []
    for src, out in [
        ("extract_time_sec", "extract_time_sec"),
        ("transform_time_sec", "transform_time_sec"),
        ("load_time_sec", "load_time_sec"),
        ("total_execution_time_sec", "total_time_sec"),
    ]:
        stats += [F.avg(src).alias(f"avg_{out}"), F.min(src).alias(f"min_{out}"), F.max(src).alias(f"max_{out}")]
    means = [
        F.avg("parallel_tasks_count").alias("avg_parallel_tasks"),
        F.avg(F.coalesce("measured_cpu_utilization", "cpu_utilization")).alias("avg_cpu_utilization"),
        F.avg(F.coalesce("measured_ram_utilization", "ram_utilization")).alias("avg_ram_utilization"),
        F.avg("speedup").alias("avg_speedup"),
        F.avg("efficiency").alias("avg_efficiency"),
        F.avg("amdahl_speedup").alias("avg_amdahl_speedup"),
        F.avg("load_balance_coeff").alias("avg_load_balance_coeff"),
        F.avg("task_load").alias("avg_task_load"),
        F.avg("critical_path_time_sec").alias("avg_critical_path_time_sec"),
        F.avg("etl_time_sec").alias("avg_etl_time_sec"),
        F.avg("predicted_time_new_sec").alias("avg_predicted_time_new_sec"),
    ]
    return m.groupBy("dataset_size").agg(*stats, *means)


def recommend_parallelism(summary: DataFrame, p_max: int = 8) -> DataFrame:
    """Parallelism 1..``p_max`` per dataset size from relative load and utilisation.

    ``r = ceil(load / mean load over all sizes)``, null when the mean is 0;
    ``least``/``greatest`` skip nulls, so a null ``r`` gives p_max-1 under
    pressure, 2 when idle and 1 otherwise. The mean over sizes is a scalar
    subquery over the (small) summary.
    """
    dag_avg = summary.agg(F.avg("avg_task_load")).scalar()
    r = F.ceil(F.try_divide(F.col("avg_task_load"), F.nullif(dag_avg, F.lit(0.0)))).cast("int")
    cpu, ram = F.col("avg_cpu_utilization"), F.col("avg_ram_utilization")
    rec = (
        F.when((cpu > 0.8) | (ram > 0.8), F.greatest(F.lit(1), F.least(F.lit(p_max), r) - 1))
        .when((cpu < 0.5) & (ram < 0.5), F.least(F.lit(p_max), F.greatest(F.lit(1), r) + 1))
        .otherwise(F.least(F.lit(p_max), F.greatest(F.lit(1), r)))
    )
    return summary.select(
        "dataset_size",
        F.col("avg_task_load").alias("task_integral_load"),
        dag_avg.alias("dag_avg_load"),
        "avg_total_time_sec",
        "avg_parallel_tasks",
        "avg_cpu_utilization",
        "avg_ram_utilization",
        F.col("avg_load_balance_coeff").alias("load_balance_coeff"),
        rec.cast("int").alias("recommended_parallel_tasks"),
    )


def adaptive_parallelism_recommendation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Recommended parallelism per dataset size from ``etl_metrics_aggregation``."""
    return recommend_parallelism(etl_metrics_aggregation(tables))


def _fallback_seconds() -> Column:
    """The fixed per-task duration estimate by task prefix; 0 for other tasks."""
    expr = F.lit(0.0)
    for task, seconds in reversed(list(EXPECTED_SECONDS.items())):
        expr = F.when(task_prefix() == task, F.lit(seconds)).otherwise(expr)
    return expr


def task_duration_forecast(tables: Mapping[str, DataFrame], *, history: int = 20) -> DataFrame:
    """Per task: mean of its ``history`` most recent non-negative run times, else the fixed estimate."""
    rows = _log(tables).where(F.col("task_id").isNotNull() & F.col("total_execution_time_sec").isNotNull())
    w = Window.partitionBy("task_id").orderBy(*recent_order())
    recent = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= history)
    good = F.col("total_execution_time_sec") >= 0
    per_task = recent.groupBy("task_id").agg(
        F.count_if(good).alias("history_count"), F.avg(F.when(good, F.col("total_execution_time_sec"))).alias("mean_sec")
    )
    tasks = _log(tables).where(F.col("task_id").isNotNull()).select("task_id").distinct()
    out = tasks.join(per_task, "task_id", "left").withColumn(
        "history_count", F.coalesce(F.col("history_count"), F.lit(0).cast("bigint"))
    )
    use_mean = (F.col("history_count") > 0) & (F.coalesce(F.col("mean_sec"), F.lit(0.0)) != 0)
    return out.select(
        "task_id", "history_count", F.when(use_mean, F.col("mean_sec")).otherwise(_fallback_seconds()).alias("forecast_sec")
    )


def smoothed_duration(tables: Mapping[str, DataFrame], *, lam: float = 0.3) -> DataFrame:
    """One exponential smoothing step of each latest record's predicted duration."""
    lam = min(max(float(lam), 0.0), 1.0)
    rec = latest_records(_log(tables))

    def floor0(c: str) -> Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))

    return rec.select(
        "dag_run_id",
        "task_id",
        (F.lit(lam) * floor0("total_execution_time_sec") + F.lit(1.0 - lam) * floor0("predicted_time_old_sec")).alias("smoothed_sec"),
    )


def task_resource_history(tables: Mapping[str, DataFrame], *, history: int = 20) -> DataFrame:
    """Each task's ``history`` most recent measured and planned CPU and RAM readings."""
    rows = (
        _log(tables)
        .where(F.col("task_id").isNotNull())
        .withColumns(
            {
                "cpu": F.coalesce("measured_cpu_utilization", "cpu_utilization"),
                "ram": F.coalesce("measured_ram_utilization", "ram_utilization"),
                "pcpu": F.coalesce("planned_cpu_utilization", "cpu_utilization", F.lit(0.0)),
                "pram": F.coalesce("planned_ram_utilization", "ram_utilization", F.lit(0.0)),
            }
        )
        .where(F.col("cpu").isNotNull() & F.col("ram").isNotNull())
    )
    w = Window.partitionBy("task_id").orderBy(*recent_order())
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= history)
        .select(
            "task_id",
            "rank",
            F.col("cpu").alias("cpu_utilization"),
            F.col("ram").alias("ram_utilization"),
            F.col("pcpu").alias("planned_cpu_utilization"),
            F.col("pram").alias("planned_ram_utilization"),
        )
    )


def sized_parallelism(load: Column, mean: Column, cpu: Column, ram: Column, p_max: int) -> tuple[Column, Column]:
    """(base, adjusted) parallelism: ``clamp(ceil(load/mean), 1, p_max)`` then -1 under pressure, +1 when idle."""
    base = F.when(mean <= 0, F.lit(1)).otherwise(
        F.least(F.lit(p_max), F.greatest(F.lit(1), F.ceil(F.try_divide(load, mean)).cast("int")))
    )
    adj = F.when((cpu > 0.8) | (ram > 0.8), base - 1).when((cpu < 0.5) & (ram < 0.5), base + 1).otherwise(base)
    return base.cast("int"), F.least(F.lit(p_max), F.greatest(F.lit(1), adj)).cast("int")


def task_sizing_report(tables: Mapping[str, DataFrame], *, p_max: int = 8) -> DataFrame:
    """Base and adjusted parallelism per latest task record from load and planned utilisation."""
    rec = latest_records(_log(tables))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    base, adj = sized_parallelism(z("task_load"), z("avg_task_load"), z("planned_cpu_utilization"), z("planned_ram_utilization"), p_max)
    return rec.select("dag_run_id", "task_id", base.alias("base_parallelism"), adj.alias("recommended_parallelism"))


def enrich_task_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Complete each latest record: split missing stage times 20/60/20 and fill
    zero speedup, efficiency, Amdahl speedup (q = 0.85), path and ETL times."""
    m = normalized_latest(_log(tables))
    t, p = F.col("total_execution_time_sec"), F.col("parallel_tasks_count")
    no_stages = (F.col("extract_time_sec") == 0) & (F.col("transform_time_sec") == 0) & (F.col("load_time_sec") == 0)

    def keep(c: str, fill: Column) -> Column:
        return F.when(F.col(c) != 0, F.col(c)).otherwise(fill)

    speedup = keep(
        "speedup", F.when((F.col("predicted_time_old_sec") > 0) & (t > 0), F.col("predicted_time_old_sec") / t).otherwise(F.lit(1.0))
    )
    return m.select(
        "dag_run_id",
        "task_id",
        F.when(no_stages, t * 0.2).otherwise(F.col("extract_time_sec")).alias("extract_time_sec"),
        F.when(no_stages, t * 0.6).otherwise(F.col("transform_time_sec")).alias("transform_time_sec"),
        F.when(no_stages, t * 0.2).otherwise(F.col("load_time_sec")).alias("load_time_sec"),
        speedup.alias("speedup"),
        keep("efficiency", speedup / p).alias("efficiency"),
        keep("amdahl_speedup", 1.0 / (F.lit(0.15) + F.lit(0.85) / p)).alias("amdahl_speedup"),
        keep("critical_path_time_sec", t).alias("critical_path_time_sec"),
        keep("etl_time_sec", t).alias("etl_time_sec"),
        F.coalesce("measured_cpu_utilization", "cpu_utilization").alias("cpu_utilization"),
        F.coalesce("measured_ram_utilization", "ram_utilization").alias("ram_utilization"),
    )


def _graph_tasks(log: DataFrame) -> DataFrame:
    """Latest records of the batch's twenty tasks, with ``task`` = their short name."""
    return latest_records(log).withColumn("task", task_prefix()).where(F.col("task").isin(list(TASKS)))


def critical_path(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per logged run, the longest duration-weighted path through the task graph."""
    log = _log(tables)
    weights = _graph_tasks(log).select(
        "dag_run_id", "task", F.greatest(F.coalesce("total_execution_time_sec", F.lit(0.0)), F.lit(0.0)).alias("w")
    )
    paths = longest_paths(weights, "dag_run_id", groups=log.select("dag_run_id"))
    return paths.groupBy("dag_run_id").agg(F.max("d").alias("critical_path_sec"))


def dependency_levels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run tasks ordered by dependency level, then criticality from load and forecast time."""
    rows = _graph_tasks(_log(tables)).select(
        "dag_run_id",
        "task_id",
        "task",
        F.coalesce("task_load", F.lit(0.0)).alias("L"),
        F.coalesce("predicted_time_new_sec", F.lit(0.0)).alias("T"),
    )
    levels = F.broadcast(task_levels(rows.sparkSession))
    run = Window.partitionBy("dag_run_id")
    rows = rows.join(levels, "task").withColumns(
        {"mean_L": F.avg("L").over(run), "max_L": F.max("L").over(run), "max_T": F.max("T").over(run)}
    )
    b = safe_ratio(F.col("max_L"), F.col("mean_L"))
    crit = (F.lit(0.7) * safe_ratio(F.col("L"), F.col("mean_L")) + F.lit(0.3) * safe_ratio(F.col("T"), F.col("max_T"))) * (
        F.lit(1.0) + F.lit(0.25) * F.greatest(b - 1, F.lit(0.0))
    )
    rows = rows.withColumn("criticality", crit)
    rank = F.row_number().over(Window.partitionBy("dag_run_id").orderBy("level", F.col("criticality").desc(), "task_id"))
    return rows.select("dag_run_id", "task_id", "level", "criticality", rank.cast("int").alias("rank"))


# ------------------------------------------------------- modelled scheduling


def _profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The planner's assumptions, one row per task; the largest values where a task is listed twice."""
    values = ("data_volume", "transformation_complexity", "sequential_time_sec", "parallelizable_fraction")
    return tables["task_profiles"].groupBy("task_id").agg(*[F.max(c).alias(c) for c in values])


def task_load_scores(
    tables: Mapping[str, DataFrame], *, alpha: float = 0.4, beta: float = 0.3, gamma: float = 0.3
) -> DataFrame:
    """Integral load per latest task record and the run's mean, max and imbalance.

    ``L = alpha*volume + beta*complexity + gamma*forecast`` (each floored at 0,
    unknown ones 0) from ``task_profiles`` and the duration forecast; imbalance
    ``B = max/mean`` (0 when the mean is not positive).
    """
    log = _log(tables)
    forecast = task_duration_forecast(tables).select("task_id", "forecast_sec")
    rows = (
        _graph_tasks(log)
        .select("dag_run_id", "task_id")
        .join(_profiles(tables), "task_id", "left")
        .join(forecast, "task_id", "left")
    )

    def pos(c: str) -> Column:
        return F.greatest(F.col(c), F.lit(0.0))

    load = F.lit(alpha) * pos("data_volume") + F.lit(beta) * pos("transformation_complexity") + F.lit(gamma) * pos("forecast_sec")
    run = Window.partitionBy("dag_run_id")
    rows = rows.withColumn("task_load", load).withColumns(
        {"run_mean_load": F.avg("task_load").over(run), "run_max_load": F.max("task_load").over(run)}
    )
    return rows.select(
        "dag_run_id",
        "task_id",
        "data_volume",
        "transformation_complexity",
        "forecast_sec",
        "task_load",
        "run_mean_load",
        "run_max_load",
        safe_ratio(F.col("run_max_load"), F.col("run_mean_load")).alias("load_balance_coeff"),
    )


def task_scaling_metrics(tables: Mapping[str, DataFrame], *, p_max: int = 8) -> DataFrame:
    """Speedup, efficiency and Amdahl speedup per latest task record.

    ``T_seq`` is the task's time on one worker by ``task_profiles`` (the
    forecast where that is unknown), ``T_par`` the forecast from its logged
    run times. P follows from the load relative to the run mean and the
    planned utilisation. Speedup is ``S = T_seq/T_par``, efficiency ``S/P``,
    and Amdahl's bound ``1/((1-q) + q/P)`` with the parallel share q within 0
    to 1, 0 if unknown. The measured speedup divides ``T_seq`` by the record's
    own run time.
    """
    log = _log(tables)
    loads = task_load_scores(tables)
    rec = _graph_tasks(log).select(
        "dag_run_id",
        "task_id",
        F.coalesce("total_execution_time_sec", F.lit(0.0)).alias("actual_sec"),
        F.coalesce("planned_cpu_utilization", F.lit(0.0)).alias("u_cpu"),
        F.coalesce("planned_ram_utilization", F.lit(0.0)).alias("u_ram"),
    )
    profiles = _profiles(tables).select("task_id", "sequential_time_sec", "parallelizable_fraction")
    rows = rec.join(loads, ["dag_run_id", "task_id"]).join(profiles, "task_id", "left")
    _, p = sized_parallelism(F.col("task_load"), F.col("run_mean_load"), F.col("u_cpu"), F.col("u_ram"), p_max)
    rows = rows.withColumn("parallelism", p).withColumns(
        {"t_seq": F.coalesce("sequential_time_sec", "forecast_sec"), "t_par": F.col("forecast_sec")}
    )
    speedup = safe_ratio(F.col("t_seq"), F.col("t_par"))
    q = F.least(F.greatest(F.col("parallelizable_fraction"), F.lit(0.0)), F.lit(1.0))
    return rows.select(
        "dag_run_id",
        "task_id",
        F.col("t_seq").alias("sequential_time_sec"),
        F.col("t_par").alias("parallel_time_sec"),
        "parallelism",
        speedup.alias("speedup"),
        safe_ratio(speedup, F.col("parallelism")).alias("efficiency"),
        (F.lit(1.0) / ((F.lit(1.0) - q) + q / F.col("parallelism"))).alias("amdahl_speedup"),
        safe_ratio(F.col("t_seq"), F.col("actual_sec")).alias("measured_speedup"),
    )


def etl_stage_time(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract, transform and load time per run from task forecasts.

    Tasks whose id starts with ``extract``, ``transform`` or ``load`` feed
    their stage; when all three are 0, the run's total sequential forecast is
    split 20/60/20. ``branch_etl_time_sec`` is the longest forecast-weighted
    branch of the task graph plus the load time.
    """
    log = _log(tables)
    latest = latest_records(log).select("dag_run_id", "task_id").join(
        task_duration_forecast(tables).select("task_id", "forecast_sec"), "task_id", "left"
    )
    f = F.coalesce(F.col("forecast_sec"), F.lit(0.0))
    tid = F.lower(F.col("task_id"))
    per_run = latest.groupBy("dag_run_id").agg(
        F.sum(F.when(tid.startswith("extract"), f).otherwise(0.0)).alias("e"),
        F.sum(F.when(tid.startswith("transform"), f).otherwise(0.0)).alias("t"),
        F.sum(F.when(tid.startswith("load"), f).otherwise(0.0)).alias("l"),
        F.sum(f).alias("total_sec"),
    )
    split = (F.col("e") == 0) & (F.col("t") == 0) & (F.col("l") == 0)
    weights = latest.withColumn("task", task_prefix()).where(F.col("task").isin(list(TASKS))).select(
        "dag_run_id", "task", F.greatest(f, F.lit(0.0)).alias("w")
    )
    branch = longest_paths(weights, "dag_run_id", groups=log.select("dag_run_id")).groupBy("dag_run_id").agg(
        F.max("d").alias("branch_sec")
    )
    out = per_run.select(
        "dag_run_id",
        F.when(split, F.col("total_sec") * 0.2).otherwise(F.col("e")).alias("extract_time_sec"),
        F.when(split, F.col("total_sec") * 0.6).otherwise(F.col("t")).alias("transform_time_sec"),
        F.when(split, F.col("total_sec") * 0.2).otherwise(F.col("l")).alias("load_time_sec"),
    ).join(branch, "dag_run_id", "left")
    return out.select(
        "dag_run_id",
        "extract_time_sec",
        "transform_time_sec",
        "load_time_sec",
        (F.col("extract_time_sec") + F.col("transform_time_sec") + F.col("load_time_sec")).alias("etl_time_sec"),
        (F.coalesce(F.col("branch_sec"), F.lit(0.0)) + F.col("load_time_sec")).alias("branch_etl_time_sec"),
    )


def pressure_cap(pressure: Column) -> Column:
    """Concurrency cap from the higher of mean CPU and RAM utilisation (fractions)."""
    return (
        F.when(pressure >= 0.85, 1).when(pressure >= 0.70, 2).when(pressure >= 0.55, 3).when(pressure >= 0.40, 4).otherwise(6)
    )


def run_summary(tables: Mapping[str, DataFrame], *, p_max: int = 8) -> DataFrame:
    """Per run: sequential and forecast parallel time, their ratio, efficiency
    over the rounded mean parallelism, mean Amdahl speedup, widest dependency
    level and concurrency headroom ``min(widest level, p_max, pressure cap)``."""
    log = _log(tables)
    spark = log.sparkSession
    scaling = task_scaling_metrics(tables, p_max=p_max)
    levels = dependency_levels(tables).groupBy("dag_run_id", "level").agg(F.count(F.lit(1)).alias("width"))
    widest = levels.groupBy("dag_run_id").agg(F.max("width").alias("widest_level"))
    util = _graph_tasks(log).groupBy("dag_run_id").agg(
        F.avg(F.coalesce("planned_cpu_utilization", F.lit(0.0))).alias("mean_cpu"),
        F.avg(F.coalesce("planned_ram_utilization", F.lit(0.0))).alias("mean_ram"),
    )
    per_run = scaling.groupBy("dag_run_id").agg(
        F.sum("sequential_time_sec").alias("sequential_time_sec"),
        F.sum("parallel_time_sec").alias("parallel_time_sec"),
        F.avg("parallelism").alias("mean_parallelism"),
        F.avg("amdahl_speedup").alias("mean_amdahl_speedup"),
        F.count(F.lit(1)).alias("tasks"),
    )
    ratio = safe_ratio(F.col("sequential_time_sec"), F.col("parallel_time_sec"))
    out = per_run.join(widest, "dag_run_id", "left").join(util, "dag_run_id", "left")
    headroom = F.least(
        F.coalesce(F.col("widest_level"), F.lit(1)).cast("int"), F.lit(p_max), pressure_cap(F.greatest("mean_cpu", "mean_ram"))
    )
    return out.select(
        "dag_run_id",
        "tasks",
        "sequential_time_sec",
        "parallel_time_sec",
        ratio.alias("speedup"),
        safe_ratio(ratio, F.greatest(F.round("mean_parallelism"), F.lit(1.0))).alias("efficiency"),
        "mean_amdahl_speedup",
        F.col("widest_level").cast("int").alias("widest_level"),
        F.greatest(F.lit(1), headroom).cast("int").alias("concurrency_headroom"),
    )


def run_report(tables: Mapping[str, DataFrame], *, p_max: int = 8) -> DataFrame:
    """One nested report record per run: load per task, task order, tasks per
    level and per-task decisions, rounded to 6 places."""
    loads = task_load_scores(tables)
    levels = dependency_levels(tables)
    scaling = task_scaling_metrics(tables, p_max=p_max)
    tasks = (
        levels.join(loads.select("dag_run_id", "task_id", "task_load"), ["dag_run_id", "task_id"], "left")
        .join(scaling.select("dag_run_id", "task_id", "parallelism", "speedup", "efficiency", "amdahl_speedup"), ["dag_run_id", "task_id"], "left")
    )

    def r6(c: str) -> Column:
        return F.round(F.col(c), 6)

    per_task = F.struct(
        F.col("rank"),
        F.col("task_id"),
        F.col("level"),
        r6("criticality").alias("criticality"),
        r6("task_load").alias("task_load"),
        F.col("parallelism"),
        r6("speedup").alias("speedup"),
        r6("efficiency").alias("efficiency"),
        r6("amdahl_speedup").alias("amdahl_speedup"),
    )
    per_level = tasks.groupBy("dag_run_id", "level").agg(F.array_sort(F.collect_list("task_id")).alias("tasks"))
    levels_arr = per_level.groupBy("dag_run_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("level", "tasks"))), lambda s: s["tasks"]).alias("levels")
    )
    report = tasks.groupBy("dag_run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("task_id", r6("task_load")))).alias("task_loads"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "task_id"))), lambda s: s["task_id"]).alias("task_order"),
        F.array_sort(F.collect_list(per_task)).alias("tasks"),
    )
    summary = run_summary(tables, p_max=p_max).drop("tasks")
    return report.join(levels_arr, "dag_run_id").join(summary, "dag_run_id", "left").select(
        "dag_run_id",
        "task_loads",
        "task_order",
        "levels",
        "tasks",
        F.round("sequential_time_sec", 6).alias("sequential_time_sec"),
        F.round("parallel_time_sec", 6).alias("parallel_time_sec"),
        F.round("speedup", 6).alias("speedup"),
        F.round("efficiency", 6).alias("efficiency"),
        "concurrency_headroom",
    )


# ----------------------------------------------------------- host readings


def clamp01(used: Column, total: Column) -> Column:
    """``used / total`` clamped to 0..1; 0 when ``total`` is not positive."""
    return F.when(total > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), used / total))).otherwise(F.lit(0.0))


def log_samples(log: DataFrame) -> DataFrame:
    """Host readings carried by the run log: one per record with a parsed date.

    ``host_id`` is the record's signal source; measured utilisation is a
    percentage (total 100), planned utilisation a fraction (total 1).
    """
    ts = iso_timestamp(F.col("execution_date"))
    measured_cpu = F.col("measured_cpu_utilization").isNotNull()
    measured_ram = F.col("measured_ram_utilization").isNotNull()
    return log.select(
        F.coalesce(F.nullif(F.col("resource_signal_source"), F.lit("")), F.lit("unknown")).alias("host_id"),
        ts.alias("ts"),
        F.coalesce("measured_cpu_utilization", "planned_cpu_utilization", "cpu_utilization").alias("cpu_used"),
        F.when(measured_cpu, 100.0).otherwise(1.0).alias("cpu_total"),
        F.coalesce("measured_ram_utilization", "planned_ram_utilization", "ram_utilization").alias("ram_used"),
        F.when(measured_ram, 100.0).otherwise(1.0).alias("ram_total"),
    ).where(F.col("ts").isNotNull())


def latest_minute_utilization(samples: DataFrame, *, lookback_minutes: int = 5) -> DataFrame:
    """Per host: the newest per-minute mean CPU and RAM utilisation within the lookback.

    ``samples``: host_id, ts, cpu_used, cpu_total, ram_used, ram_total. The
    lookback ends at the host's newest sample.
    """
    per_minute = samples.groupBy("host_id", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.avg(clamp01(F.col("cpu_used"), F.col("cpu_total"))).alias("cpu_utilization"),
        F.avg(clamp01(F.col("ram_used"), F.col("ram_total"))).alias("ram_utilization"),
        F.count(F.lit(1)).alias("samples"),
    )
    newest = samples.groupBy("host_id").agg(F.max("ts").alias("now"))
    window = per_minute.join(newest, "host_id").where(
        F.col("minute") >= F.timestamp_add("MINUTE", F.lit(-lookback_minutes), F.date_trunc("minute", "now"))
    )
    latest = window.groupBy("host_id").agg(
        F.max_by(F.struct("minute", "cpu_utilization", "ram_utilization", "samples"), "minute").alias("r")
    )
    return latest.select("host_id", "r.minute", "r.cpu_utilization", "r.ram_utilization", "r.samples")


def host_utilization(tables: Mapping[str, DataFrame], *, lookback_minutes: int = 5) -> DataFrame:
    """Latest per-minute CPU and RAM utilisation per host, from the run log's readings."""
    return latest_minute_utilization(log_samples(_log(tables)), lookback_minutes=lookback_minutes)


def interval_utilization(intervals: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean of per-minute mean utilisation of the samples inside each interval.

    ``intervals``: dag_run_id, task_id, host_id, started_at, finished_at.
    Each interval is exploded into its minute buckets and equi-joined with the
    samples on (host, minute); the range predicate then keeps samples inside
    the interval. Null when there is no sample or the interval is empty.
    """
    buckets = intervals.where(F.col("finished_at") > F.col("started_at")).withColumn(
        "minute",
        F.explode(F.sequence(F.date_trunc("minute", "started_at"), F.date_trunc("minute", "finished_at"), F.expr("INTERVAL 1 MINUTE"))),
    )
    s = samples.withColumn("minute", F.date_trunc("minute", "ts"))
    inside = buckets.join(s, ["host_id", "minute"]).where(F.col("ts").between(F.col("started_at"), F.col("finished_at")))
    per_minute = inside.groupBy("dag_run_id", "task_id", "minute").agg(
        F.avg(clamp01(F.col("cpu_used"), F.col("cpu_total"))).alias("cpu"),
        F.avg(clamp01(F.col("ram_used"), F.col("ram_total"))).alias("ram"),
    )
    means = per_minute.groupBy("dag_run_id", "task_id").agg(F.avg("cpu").alias("cpu_utilization"), F.avg("ram").alias("ram_utilization"))
    return intervals.select("dag_run_id", "task_id").join(means, ["dag_run_id", "task_id"], "left")


def task_runtime_utilization(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Mean CPU and RAM utilisation of the host readings inside each latest task's run interval."""
    log = _log(tables)
    rec = latest_records(log)
    start = iso_timestamp(F.col("execution_date"))
    intervals = rec.select(
        "dag_run_id",
        "task_id",
        F.coalesce(F.nullif(F.col("resource_signal_source"), F.lit("")), F.lit("unknown")).alias("host_id"),
        start.alias("started_at"),
        F.timestamp_add("MICROSECOND", (F.coalesce("total_execution_time_sec", F.lit(0.0)) * 1e6).cast("long"), start).alias("finished_at"),
    )
    return interval_utilization(intervals, log_samples(log))
