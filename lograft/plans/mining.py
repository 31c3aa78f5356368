"""Template mining jobs over log files and the reports built on them.

All reports read one stored table of mined lines, so the miner runs once per
input and session.  Cluster numbers (``cluster_id``) and running cluster
counts are computed from the small set of founding lines with
range-partitioned prefix sums, never with a window over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions.headers import day_start, header_format, header_level, header_ts, hour_start
from lograft.functions.text import service_of_path, strip_log_header, tokens
from lograft.operators.components import connected_components
from lograft.operators.joins import broadcast_if_small
from lograft.operators.masking import apply_rules, load_rules
from lograft.operators.mining import CREATED, UNCHANGED, WILDCARD, MinerConfig, mine_templates
from lograft.operators.ranking import with_global_rank, with_global_running_sum, with_running
from lograft.plans.lines import numbered_lines
from lograft.plans.store import stored
from lograft.session import materialize, work_dir
from lograft.sources.tables import read_table, table_path

MINED_COLUMNS = ["seq", "change_type", "cluster_key", "cluster_size", "template", "n_tokens", "route"]


def mined_lines(spark: SparkSession, data_dir: str, config: MinerConfig = MinerConfig()) -> DataFrame:
    """Every line of ``log_lines`` mined in (path, line_no) order, stored once.

    Columns: seq, path, line_no, line, message and the mining result.
    """
    def build() -> DataFrame:
        lines = numbered_lines(spark, data_dir).withColumn("message", strip_log_header("line"))
        return mine_templates(lines, "seq", "message", carry=["path", "line_no", "line"], config=config)

    return (stored(spark, ("mined_lines", config), table_path(data_dir, "log_lines"), build)
            .withColumn("message", strip_log_header("line")))


def clusters(mined: DataFrame) -> DataFrame:
    """Final clusters: cluster_key, size, final template, leaf and cluster_id.

    ``cluster_id`` is the 1-based rank of ``cluster_key``; the ranking runs
    over the clusters only.
    """
    sizes = mined.groupBy("cluster_key").agg(F.max("cluster_size").alias("size"))
    # A template changes in few lines, so texts are compared for those alone.
    last = (mined.filter(F.col("change_type") != UNCHANGED).groupBy("cluster_key")
            .agg(F.max_by(F.struct("template", "n_tokens", "route"), "seq").alias("last")))
    final = sizes.join(last, "cluster_key").select("cluster_key", "size", "last.*")
    return with_global_rank(final, ["cluster_key"], "cluster_id")


def final_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final clusters of all log lines, stored once: cluster_key, size, template and leaf."""
    return stored(spark, ("clusters",), table_path(data_dir, "log_lines"),
                  lambda: clusters(mined_lines(spark, data_dir)))


def founders_before(mined: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe ``seq``, the clusters founded at or before it.

    Founding lines and probes are merged and a running count of founders is
    taken along seq (a founder that is itself a probe counts itself).
    """
    founders = (mined.filter(F.col("change_type") == CREATED)
                .select("seq", F.lit(1).alias("_f"), F.lit(False).alias("_probe")))
    probe_rows = probes.select("seq", F.lit(0).alias("_f"), F.lit(True).alias("_probe"))
    merged = founders.unionByName(probe_rows)
    counted = with_global_running_sum(merged, ["seq", "_probe"], F.col("_f"), "clusters")
    return counted.filter("_probe").select("seq", "clusters")


def mine_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's cluster and template after it, in (path, line_no) order."""
    return mined_lines(spark, data_dir).select(*MINED_COLUMNS)


def template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final clusters, largest first, then by cluster_id."""
    return (final_clusters(spark, data_dir).select("cluster_id", "size", "template")
            .orderBy(F.desc("size"), F.asc("cluster_id")))


def template_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final clusters under their prefix-tree path (token count, route)."""
    return (final_clusters(spark, data_dir)
            .select("n_tokens", "route", "cluster_id", "size", "template")
            .orderBy("n_tokens", "route", "cluster_id"))


def _changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    mined = mined_lines(spark, data_dir)
    changed = mined.filter(F.col("change_type") != UNCHANGED)
    ids = broadcast_if_small(final_clusters(spark, data_dir).select("cluster_key", "cluster_id"))
    counts = founders_before(mined, changed.select("seq"))
    return (changed.join(ids, "cluster_key").join(counts, "seq")
            .select("seq", "message", "change_type", "cluster_id", "cluster_size", "template",
                    F.col("clusters").alias("cluster_count")))


def template_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that created a cluster or changed a template, with the result as JSON."""
    rows = _changed_rows(spark, data_dir)
    result = F.to_json(F.struct(
        "change_type", "cluster_id", "cluster_size",
        F.col("template").alias("template_mined"), "cluster_count"),
        {"ignoreNullFields": "false"})
    return rows.select(F.col("seq").alias("line_no"), "message", result.alias("result"))


def offline_mining_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline report: every line that created or changed a cluster.

    Its companion reports read the same stored mined rows:
    :func:`mining_progress`, :func:`mining_summary`, :func:`template_catalog`
    and :func:`template_tree`.
    """
    rows = _changed_rows(spark, data_dir)
    return rows.select(F.col("seq").alias("line_no"), "message", "change_type", "cluster_id",
                       "cluster_size", "template")


def mining_progress(spark: SparkSession, data_dir: str, every: int = 10000) -> DataFrame:
    """Clusters founded after every full block of ``every`` lines."""
    mined = mined_lines(spark, data_dir)
    probes = mined.filter(F.col("seq") % every == 0).select("seq")
    return founders_before(mined, probes).select(
        F.col("seq").alias("line_no"), F.col("clusters").cast("long"))


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines mined and clusters found."""
    return mined_lines(spark, data_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("change_type") == CREATED).alias("clusters"))


def result_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's mining result as one JSON object (NULLs kept)."""
    js = F.to_json(F.struct("change_type", "cluster_key", "cluster_size", "template"),
                   {"ignoreNullFields": "false"})
    return mined_lines(spark, data_dir).select("seq", js.alias("json"))


def rare_template_lines(spark: SparkSession, data_dir: str, max_size: int = 2) -> DataFrame:
    """Lines of clusters that hold at most ``max_size`` lines at the end."""
    rare = final_clusters(spark, data_dir).filter(F.col("size") <= max_size).select("cluster_key", "size")
    return (mined_lines(spark, data_dir).join(broadcast_if_small(rare), "cluster_key")
            .select("seq", "path", "line_no", "message", "cluster_key", "size"))


def template_examples(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k earliest lines of every cluster, with its final template.

    ``row_number() <= k`` is planned as a partial top-k before the shuffle,
    so a hot cluster sends only k rows per map task.
    """
    w = Window.partitionBy("cluster_key").orderBy("seq")
    first = (mined_lines(spark, data_dir)
             .withColumn("example_no", F.row_number().over(w))
             .filter(F.col("example_no") <= k))
    final = final_clusters(spark, data_dir).select("cluster_key", F.col("template").alias("final_template"))
    return (first.join(broadcast_if_small(final), "cluster_key")
            .select("cluster_key", F.col("example_no").cast("int"), "seq", "path", "line_no", "line",
                    "final_template"))


def template_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token values at the wildcard positions of each line's final template."""
    # Templates without a variable position give no rows; of real logs they are most, and the longest.
    varied = (final_clusters(spark, data_dir).where(F.array_contains(F.split("template", " "), WILDCARD))
              .select("cluster_key", "template"))
    mined = mined_lines(spark, data_dir).select("seq", "cluster_key", "message").join(broadcast_if_small(varied), "cluster_key")
    # Paired before they are exploded, so a message is cut into tokens once and not for each of them.
    pairs = F.arrays_zip(F.split("template", " ").alias("part"), tokens("message").alias("value"))
    slots = mined.select("seq", "cluster_key", F.posexplode(pairs).alias("at", "slot"))
    return (slots.filter(F.col("slot.part") == WILDCARD)
            .select("seq", "cluster_key", (F.col("at") + 1).cast("int").alias("pos"), "slot.value"))


def template_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stands at each variable position of each template: how many different values, and the spread of numbers.

    Counts and quantile summaries are merged from partial ones, and values are
    made distinct before they are counted, so a very frequent template does not
    fill one task.  Quantiles are within 0.0001 of their rank.
    """
    values = template_parameters(spark, data_dir)
    number = F.when(F.col("value").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("value").cast("double"))
    spread = values.withColumn("number", number).groupBy("cluster_key", "pos").agg(
        F.count(F.lit(1)).alias("lines"), F.count("number").alias("numbers"), F.min("number").alias("min_number"),
        F.max("number").alias("max_number"), F.avg("number").alias("avg_number"),
        F.percentile_approx("number", [0.5, 0.99], 10_000).alias("quantiles"))
    different = (values.select("cluster_key", "pos", "value").distinct().groupBy("cluster_key", "pos")
                 .agg(F.count(F.lit(1)).alias("distinct_values")))
    return (spread.join(different, ["cluster_key", "pos"])
            .join(final_clusters(spark, data_dir).select("cluster_key", "template"), "cluster_key")
            .select("cluster_key", "pos", "template", "lines", "distinct_values", "numbers", "min_number", "max_number",
                    "avg_number", F.get("quantiles", F.lit(0)).alias("median_number"),
                    F.get("quantiles", F.lit(1)).alias("p99_number")))


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (a, b) of word sets that share at least ``percent`` of the words found in either.

    ``sets`` has node (long) and words (distinct, none empty).  The words of a
    set are ordered from rare to frequent.  Two similar sets then share one of
    their first words, so only sets that do are compared, and of those only
    the ones whose sizes and remaining words leave room for enough shared ones.
    """
    counted = sets.select("node", F.explode("words").alias("word"))
    frequency = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = (counted.join(broadcast_if_small(frequency), "word").groupBy("node")
               .agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
               .withColumn("size", F.size("words")))
    # Of k words, similar sets share at least k * percent / 100, so at most the others come before the first shared one.
    first = materialize(ordered.select("*", F.posexplode(F.slice(
        "words", F.lit(1), F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1)).alias("at", "word")))
    a, b = (first.select("word", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "words", "size", "at")]) for side in "ab")
    both = F.col("size_a") + F.col("size_b")
    room = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (a.join(b, "word").where(F.col("node_a") < F.col("node_b"))
            .where((100 + percent) * room >= percent * both).where((100 + percent) * shared >= percent * both)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def family_members(final: DataFrame, percent: int = 80) -> DataFrame:
    """Clusters (cluster_key, size, template) with the family they belong to.

    Clusters are linked if their fixed words are the same or similar, however
    the words are ordered or repeated; a family is all that links connect.
    """
    words = F.array_sort(F.array_remove(F.array_remove(F.array_distinct(F.split("template", " ")), WILDCARD), ""))
    worded = final.select("cluster_key", "size", "template", words.alias("words"))
    sets = materialize(worded.groupBy("words").agg(F.min("cluster_key").alias("node")))
    groups = connected_components(similar_sets(sets.where(F.size("words") > 0), percent))
    named = (sets.join(groups.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
             .select("words", F.coalesce("component", "node").alias("family_key")))
    members = materialize(worded.join(named, "words").select("cluster_key", "template", "size", "family_key"))
    totals = members.groupBy("family_key").agg(F.count(F.lit(1)).alias("family_clusters"), F.sum("size").alias("family_lines"))
    return members.join(totals, "family_key").select("cluster_key", "template", "family_key", "family_clusters", "family_lines")


def template_families(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    """Brings together templates that are one kind of message but were mined apart, as their length or first word differs."""
    return family_members(final_clusters(spark, data_dir), percent)


def template_counts_per_service_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mined lines per service, UTC hour of log time and cluster."""
    rows = mined_lines(spark, data_dir).select(
        service_of_path("path").alias("service"),
        hour_start(header_ts("line")).alias("hour"), "cluster_key")
    return rows.groupBy("service", "hour", "cluster_key").agg(F.count(F.lit(1)).alias("lines"))


def service_template_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: lines, distinct clusters, and clusters no other service uses."""
    pairs = (mined_lines(spark, data_dir)
             .groupBy(service_of_path("path").alias("service"), "cluster_key")
             .agg(F.count(F.lit(1)).alias("_lines")))
    sharing = pairs.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("_services"))
    return (pairs.join(sharing, "cluster_key")
            .groupBy("service")
            .agg(F.sum("_lines").cast("long").alias("lines"),
                 F.count(F.lit(1)).alias("clusters"),
                 F.count_if(F.col("_services") == 1).alias("own_clusters")))


def error_templates_per_service(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per service, the k clusters holding most of its ERROR lines."""
    errors = (mined_lines(spark, data_dir)
              .filter(header_level("line") == "ERROR")
              .groupBy(service_of_path("path").alias("service"), "cluster_key")
              .agg(F.count(F.lit(1)).alias("errors")))
    w = Window.partitionBy("service").orderBy(F.desc("errors"), F.asc("cluster_key"))
    top = errors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    final = final_clusters(spark, data_dir).select("cluster_key", F.col("template").alias("final_template"))
    return (top.join(broadcast_if_small(final), "cluster_key")
            .select("service", F.col("rank").cast("int"), "cluster_key", "errors", "final_template"))


def mine_templates_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """One independent model per service (keyed streams), over all lines."""
    lines = (numbered_lines(spark, data_dir)
             .withColumn("service", service_of_path("path"))
             .withColumn("message", strip_log_header("line")))
    mined = mine_templates(lines, "seq", "message", group=["service"])
    return mined.select("seq", "service", "change_type", "cluster_key", "cluster_size", "template")


def mine_masked_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates of messages masked by the ordered rules before mining."""
    rules = load_rules(read_table(spark, data_dir, "mask_rules"))
    lines = numbered_lines(spark, data_dir).withColumn(
        "masked", apply_rules(strip_log_header("line"), rules))
    mined = mine_templates(lines, "seq", "masked", carry=["masked"])
    return mined.select("seq", "masked", "change_type", "cluster_key", "cluster_size", "template")


def template_drift_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's daily share of its service's lines, and the change from
    the cluster's previous day with lines, to spot message kinds that surge
    or fade.

    Columns: service, day (UTC), cluster_key, lines, share, previous_share
    (NULL on the cluster's first day) and change (share - previous_share).
    Lines without a log time are left out.
    """
    rows = (mined_lines(spark, data_dir)
            .select(service_of_path("path").alias("service"),
                    F.date_from_unix_date(F.floor(F.unix_seconds(day_start(header_ts("line"))) / 86400).cast("int"))
                    .alias("day"), "cluster_key")
            .filter(F.col("day").isNotNull()))
    per = rows.groupBy("service", "day", "cluster_key").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("service", "day").agg(F.sum("lines").alias("_total"))
    shares = per.join(totals, ["service", "day"]).withColumn("share", F.col("lines") / F.col("_total"))
    w = Window.partitionBy("service", "cluster_key").orderBy("day")
    prev = F.lag("share").over(w)
    return shares.select("service", "day", "cluster_key", "lines", F.col("share").cast("double"),
                         prev.cast("double").alias("previous_share"),
                         (F.col("share") - prev).cast("double").alias("change"))


def _numbered_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of each log file as (path, number, kind, is_error); stack traces belong to the entry above them.

    An entry's kind is the cluster of its first line.  Numbers rise by one within a file.
    """
    lines = mined_lines(spark, data_dir).select("path", "line_no", "cluster_key", header_level("line").alias("level"),
                                                header_format("line").isNotNull().cast("long").alias("starts"))
    # NULL on the first line of a file, which starts an entry even without a header.
    above = with_running(lines, ["path"], ["line_no"], F.col("starts"), "above", exclusive=True)
    return materialize(above.where("starts = 1 OR above IS NULL").select(
        "path", (F.coalesce("above", F.lit(0)) + F.col("starts")).alias("number"), F.col("cluster_key").alias("kind"),
        F.coalesce(F.col("level") == "ERROR", F.lit(False)).alias("is_error")))


def error_warning_signs(spark: SparkSession, data_dir: str, entries_before: int = 10) -> DataFrame:
    """Message kinds seen shortly before errors, compared with how often they are seen before any entry.

    Only errors look back entry by entry.  For all other entries it is enough
    to know how far an entry lies behind the one of its kind before it: that
    tells how many later entries see the kind because of this one alone.
    """
    entries = _numbered_entries(spark, data_dir)
    last = entries.groupBy(F.col("path").alias("of")).agg(F.max("number").alias("last"))
    repeats = with_running(entries.select("path", "kind", "number"), ["path", "kind"], ["number"], F.col("number"), "previous",
                           how="max", exclusive=True)
    seen_until = F.least(F.greatest(F.col("previous") + entries_before, "number"), "last")
    base = (repeats.join(broadcast_if_small(last), F.col("path") == F.col("of")).groupBy(F.col("kind").alias("sign_key"))
            .agg(F.sum(F.least(F.col("number") + entries_before, "last") - seen_until).alias("followed")))
    errors = entries.where("is_error").select("path", F.col("number").alias("error"), F.col("kind").alias("error_key"))
    asked = errors.select("*", F.explode(F.sequence(F.col("error") - entries_before, F.col("error") - 1)).alias("number"))
    preceded = (asked.join(entries.select("path", "number", F.col("kind").alias("sign_key")), ["path", "number"])
                .select("path", "error", "error_key", "sign_key").distinct()
                .groupBy("error_key", "sign_key").agg(F.count(F.lit(1)).alias("preceded")))
    totals = errors.groupBy("error_key").agg(F.count(F.lit(1)).alias("errors"))
    names = final_clusters(spark, data_dir)
    share = F.col("followed") / F.lit(entries.count())
    return (preceded.join(totals, "error_key").join(base, "sign_key")
            .join(names.select(F.col("cluster_key").alias("error_key"), F.col("template").alias("error_template")), "error_key")
            .join(names.select(F.col("cluster_key").alias("sign_key"), F.col("template").alias("sign_template")), "sign_key")
            .select("error_key", "sign_key", "error_template", "sign_template", "errors", "preceded", share.alias("base_share"),
                    (F.col("preceded") / F.col("errors") / share).alias("lift")))


def mining_config_comparison(spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (30, 40, 50, 60)) -> DataFrame:
    """How the similarity threshold and masking change what is mined, over all log lines.

    Each configuration is compared with the default one (40 percent, not
    masked) by the pairs of lines that share a cluster.  Pairs are counted from
    the sizes of clusters and of their intersections, never formed.
    """
    rules = load_rules(read_table(spark, data_dir, "mask_rules"))
    message = strip_log_header("line")
    # Both forms of a line are mined side by side; the number keeps them apart and in order.
    forms = F.array(F.struct(F.lit(0).alias("masked"), message.alias("message")),
                    F.struct(F.lit(1).alias("masked"), apply_rules(message, rules).alias("message")))
    both = (numbered_lines(spark, data_dir).select("seq", F.explode(forms).alias("form"))
            .select((F.col("seq") * 2 + F.col("form.masked")).alias("seq"), "form.*"))
    # Masking costs more than mining, so it is done once for all thresholds.
    folder = work_dir(spark, "message-forms")
    both.write.parquet(folder)
    both = spark.read.parquet(folder)
    usual = mined_lines(spark, data_dir).select(F.col("seq").alias("line"), F.col("cluster_key").alias("usual"))
    shared = None
    for percent in percents:
        mined = mine_templates(both, "seq", "message", group=["masked"], config=MinerConfig(similarity=percent / 100))
        lines = mined.select(F.floor(F.col("seq") / 2).alias("line"), "masked", "cluster_key")
        counts = (lines.join(usual, "line").groupBy("masked", "cluster_key", "usual").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("similarity_pct", F.lit(percent)))
        shared = counts if shared is None else shared.union(counts)

    def pairs(n: str):
        return F.floor(F.col(n) * (F.col(n) - 1) / 2)

    clusters_of = shared.groupBy("similarity_pct", "masked", "cluster_key").agg(
        F.sum("n").alias("lines"), F.sum(pairs("n")).alias("common"))
    return (clusters_of.groupBy("similarity_pct", "masked")
            .agg(F.count(F.lit(1)).alias("clusters"), F.count_if(F.col("lines") == 1).alias("single_lines"),
                 F.sum(pairs("lines")).alias("pairs"), F.sum("common").alias("common_pairs"))
            .withColumn("masked", F.col("masked") == 1))
