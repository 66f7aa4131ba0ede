"""Jobs that keep the published person clusters current, usable and checked.

The published map gives every known record a cluster. These jobs extend it
with new records and checked submissions, merge each cluster into one record,
and measure clusters and blocking rules against what is already known.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinseek.functions import text as tx
from twinseek.operators import blocking as bl
from twinseek.operators import cluster as cl
from twinseek.operators import compare as cmp
from twinseek.operators import enhance as en
from twinseek.operators import intake as ik
from twinseek.operators import model as md
from twinseek.operators import words as wd
from twinseek.operators.bridges import find_bridges
from twinseek.plans import persons as pj
from twinseek.plans.intake import check_intake_batch
from twinseek.session import output_dir
from twinseek.sources import sinks
from twinseek.sources.tables import PERSON_COLUMNS, persons, read_table

SINGLE = "singleton_"


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cluster_map").select("unique_id", "cluster_id")


# ---------------------------------------------------------------- one record per person

# Columns that describe one place and are only right together.
PLACE = ["address", "zip", "city", "state", "lat", "lon"]


def merge_clusters(records: DataFrame, text_columns: set[str]) -> DataFrame:
    """One row per ``cluster_id``: of every column the newest filled value, places taken whole from one record.

    Newest is the latest ``created_at``, nulls last, ties by the smaller id.
    Every value is an aggregate with partial results before the shuffle, so a
    cluster of any size costs one row per task.
    """
    # min_by takes the smallest key: seconds count down from the newest, and a missing time comes last.
    newest = [F.col("created_at").isNull(), -F.unix_micros(F.col("created_at").cast("timestamp")), F.col("unique_id")]

    def filled(name: str) -> Column:
        return F.col(name).isNotNull() & (tx.trim_ws(F.col(name)) != "") if name in text_columns else F.col(name).isNotNull()

    def best(value: Column, *first: Column) -> Column:
        return F.min_by(value, F.struct(*[c.alias(f"k{i}") for i, c in enumerate([*first, *newest])]))

    single = [c for c in PERSON_COLUMNS if c not in [*PLACE, "unique_id"]]
    merged = records.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("records"), best(F.col("unique_id")).alias("unique_id"),
        best(F.struct(*PLACE), ~F.coalesce(filled("address"), F.lit(False))).alias("place"),
        *[best(F.when(filled(c), F.col(c)), ~F.coalesce(filled(c), F.lit(False))).alias(c) for c in single])
    return merged.select("cluster_id", "records", *[F.col(f"place.{c}").alias(c) if c in PLACE else F.col(c) for c in PERSON_COLUMNS])


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """One merged record per published cluster, written as a table: the person list without duplicates."""
    records = persons(spark, folder)
    text = {name for name, kind in records.dtypes if kind == "string"}
    clustered = records.join(_published(spark, folder), "unique_id", "left") \
        .withColumn("cluster_id", F.coalesce("cluster_id", F.concat(F.lit(SINGLE), "unique_id")))
    return sinks.write_parquet(merge_clusters(clustered, text), output_dir(spark, "golden_records"))


# ---------------------------------------------------------------- extending the published map

def refresh_map(published: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``published`` (unique_id, cluster_id, assigned_at) with a row for every submission judged duplicate or unique.

    Duplicates join the cluster of their best record, which gets a row of its
    own when it had none. Rows already there stay as they are, so a second
    refresh with the same verdicts changes nothing.
    """
    own = F.concat(F.lit("intake_"), F.col("intake_id").cast("string"))
    known = published.select(F.col("unique_id").alias("best_unique_id"), F.col("cluster_id").alias("known"))
    duplicates = verdicts.where("result = 'duplicate'").select("intake_id", "best_unique_id").join(known, "best_unique_id", "left") \
        .withColumn("cluster_id", F.coalesce("known", F.concat(F.lit(SINGLE), "best_unique_id")))
    added = duplicates.select(own.alias("unique_id"), "cluster_id") \
        .union(duplicates.where("known IS NULL").select("best_unique_id", "cluster_id")) \
        .union(verdicts.where("result = 'unique'").select(own, F.concat(F.lit(SINGLE), own))).distinct()
    return published.unionByName(added.join(published.select("unique_id"), "unique_id", "left_anti")
                                 .withColumn("assigned_at", F.current_timestamp().cast(published.schema["assigned_at"].dataType)))


def cluster_map_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The published cluster map with the verdicts of checked submissions merged in, written as a table."""
    published = read_table(spark, folder, "cluster_map").select("unique_id", "cluster_id", "assigned_at")
    return sinks.write_parquet(refresh_map(published, check_intake_batch(spark, folder)), output_dir(spark, "cluster_map"))


def extend_clusters(records: DataFrame, links: DataFrame, published: DataFrame) -> DataFrame:
    """(unique_id, cluster_id, previous_cluster_id) of all records after linking those that have no published cluster.

    ``links`` are trusted pairs (unique_id_l, unique_id_r). Only pairs with a
    new record count, so published clusters grow and merge but never split.
    A published cluster is one node, which keeps the graph as small as the
    new records and their neighbours.
    """
    known = records.select("unique_id").join(published, "unique_id", "left")
    # The letter in front tells clusters from records and sorts clusters first.
    node = known.select("unique_id", F.col("cluster_id").isNull().alias("new"),
                        F.when(F.col("cluster_id").isNotNull(), F.concat(F.lit("c"), "cluster_id"))
                        .otherwise(F.concat(F.lit("r"), "unique_id")).alias("node"))
    edges = links.select("unique_id_l", "unique_id_r").join(node.toDF("unique_id_l", "new_l", "src"), "unique_id_l") \
        .join(node.toDF("unique_id_r", "new_r", "dst"), "unique_id_r").where("new_l OR new_r").select("src", "dst")
    component = cl.connected_components(edges, "src", "dst")
    alone = F.when(F.col("new"), F.concat(F.lit(SINGLE), "unique_id")).otherwise(F.expr("substring(node, 2)"))
    return node.join(component, "node", "left") \
        .select("unique_id", F.coalesce(F.expr("substring(component, 2)"), alone).alias("cluster_id"),
                F.when(~F.col("new"), F.expr("substring(node, 2)")).alias("previous_cluster_id"))


def new_record_links(spark: SparkSession, folder: str, index: str, new: DataFrame, records: int) -> DataFrame:
    """Links (unique_id_l, unique_id_r) of the ``new`` keyed records with each other and with the records of a blocking index."""
    model = pj.stored_model(spark, folder)
    pairs = bl.pairs(new, pj.FIXED_RULES, payload=en.MATCH_KEYS).unionByName(bl.index_pairs(new, index, pj.FIXED_RULES, "unique_id", en.MATCH_KEYS))
    scored = md.score(cmp.add_gammas(pairs, [cmp.COMPARISONS_BY_COLUMN[c] for c in model.comparisons]), model)
    return scored.where(F.col("match_probability") >= md.threshold_for(records)).select("unique_id_l", "unique_id_r")


def incremental_dedupe_persons(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Clusters of all records after linking the newly arrived ones, written as the new cluster map.

    New are the records without a published cluster. They meet the known ones
    through a blocking index, so the pairs built and scored grow with the new
    records only. ``index`` names the managed table that keeps the index from
    one run to the next; each run first adds the records published since the
    last one. Without a name the index serves this run alone.
    """
    published = _published(spark, folder)
    keyed = pj.keyed_persons(spark, folder)
    # Written once: the new records are few, and several joins read them.
    new = sinks.write_parquet(keyed.join(published, "unique_id", "left_anti"), output_dir(spark, "new_records"))
    table, known = index or f"blocking_index_{uuid.uuid4().hex}", keyed.join(published, "unique_id", "left_semi")
    if spark.catalog.tableExists(table):
        known = known.join(spark.table(table).select(F.col("_id").alias("unique_id")), "unique_id", "left_anti")
    bl.write_index(known, pj.FIXED_RULES, "unique_id", en.MATCH_KEYS, table)
    records = pj.person_columns(spark, folder)
    links = new_record_links(spark, folder, table, new, records.count())
    clusters = sinks.write_parquet(extend_clusters(records, links, published), output_dir(spark, "extended_clusters"))
    if index is None:
        spark.sql(f"DROP TABLE {table}")
    return clusters


# ---------------------------------------------------------------- measuring clusters and rules

AUDIT_THRESHOLDS = [0.75, 0.85, 0.9, 0.99]


def _pairs(count: str) -> Column:
    return F.expr(f"coalesce(sum({count} * ({count} - 1) div 2), 0L)")


def persons_pair_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the clusters against audited identities, for each threshold one might choose."""
    scored = sinks.write_parquet(pj.scored_pairs(spark, folder).where(F.col("match_probability") >= min(AUDIT_THRESHOLDS))
                                 .select("unique_id_l", "unique_id_r", "match_probability"), output_dir(spark, "audited_pairs"))
    audited = pj.person_columns(spark, folder).join(
        read_table(spark, folder, "person_audit").where("person_no IS NOT NULL").select("unique_id", "person_no").distinct(), "unique_id")
    rows = None
    for threshold in AUDIT_THRESHOLDS:
        component = cl.connected_components(scored.where(F.col("match_probability") >= threshold), "unique_id_l", "unique_id_r")
        # Records on no link form clusters of their own; the prefix keeps them apart from components named by an id.
        both = cl.attach_clusters(audited, component).groupBy("cluster_id", "person_no").agg(F.count(F.lit(1)).alias("n"))
        counts = both.groupBy("cluster_id").agg(F.sum("n").alias("n")).agg(_pairs("n").alias("cluster_pairs")) \
            .join(both.groupBy("person_no").agg(F.sum("n").alias("n")).agg(_pairs("n").alias("true_pairs"))) \
            .join(both.agg(_pairs("n").alias("common_pairs"))).select(F.lit(threshold).alias("threshold"), "*")
        rows = counts if rows is None else rows.union(counts)
    return rows.withColumn("precision", F.try_divide("common_pairs", "cluster_pairs")) \
        .withColumn("recall", F.try_divide("common_pairs", "true_pairs"))


def rule_recall_by_cluster_size(spark: SparkSession, folder: str) -> DataFrame:
    """Share of published same-cluster pairs that each kept blocking rule finds, by cluster size."""
    kept = {row["rule"] for row in pj.rule_selection(spark, folder).where("kept").select("rule").collect()}
    rules = [bl.Rule(rule.name, ("cluster_id", *rule.keys)) for rule in pj.candidate_rules() if rule.name in kept]
    keys = sorted({key for rule in rules for key in rule.keys} - {"cluster_id"})
    records = pj.rule_ready_persons(spark, folder).select("unique_id", *keys).join(_published(spark, folder), "unique_id")
    sizes = records.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("int").alias("cluster_size")).where("cluster_size > 1")
    blocks = bl.rule_rows(records, rules, "unique_id", ["cluster_id"]) \
        .groupBy("cluster_id", *bl.key_columns(rules)).agg(F.count(F.lit(1)).alias("n"))
    found = blocks.join(sizes, "cluster_id").groupBy("_rule", "cluster_size").agg(_pairs("n").alias("found_pairs"))
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("_rule"), F.lit(rule.name).alias("rule")) for i, rule in enumerate(rules)]))
    return sizes.groupBy("cluster_size").agg(F.count(F.lit(1)).alias("clusters")) \
        .withColumn("cluster_pairs", F.expr("clusters * cluster_size * (cluster_size - 1) div 2")) \
        .select("*", named.alias("r")).select("cluster_size", "clusters", "cluster_pairs", "r.*") \
        .join(found, ["_rule", "cluster_size"], "left") \
        .select("rule", "cluster_size", "clusters", "cluster_pairs", F.coalesce("found_pairs", F.lit(0)).cast("long").alias("found_pairs"),
                (F.coalesce("found_pairs", F.lit(0)) / F.col("cluster_pairs")).alias("share"))


def cluster_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Links that alone hold two groups of at least two records together, the usual sign of two persons merged by mistake."""
    links = sinks.write_parquet(pj.linked_pairs(spark, folder), output_dir(spark, "cluster_links"))
    return find_bridges(links, "unique_id_l", "unique_id_r", least=2) \
        .join(links, ["unique_id_l", "unique_id_r"]).select("unique_id_l", "unique_id_r", F.col("component").alias("cluster_id"), "match_probability",
                                                            F.col("nodes_l").alias("records_l"), F.col("nodes_r").alias("records_r"))


def disagreements(records: DataFrame, scored: DataFrame, threshold: float) -> DataFrame:
    """Pairs on which clusters and audit disagree, with the stage at fault.

    ``records`` has unique_id, cluster_id and person_no, all filled, and
    ``scored`` every compared pair with its match_probability.
    """
    rules = [bl.Rule("person", ("person_no",)), bl.Rule("cluster", ("cluster_id",))]
    one_person, one_cluster = F.col("person_no_l") == F.col("person_no_r"), F.col("cluster_id_l") == F.col("cluster_id_r")
    pairs = bl.pairs(records, rules).where(one_person != one_cluster).select("unique_id_l", "unique_id_r", one_person.alias("one_person"))
    compared = F.col("match_probability").isNotNull()
    error = F.when(F.col("one_person"), F.when(compared, "missed_low_score").otherwise("missed_not_compared")) \
        .when(compared & (F.col("match_probability") >= threshold), "wrong_link").otherwise("wrong_chain")
    return pairs.join(scored.select("unique_id_l", "unique_id_r", "match_probability"), ["unique_id_l", "unique_id_r"], "left") \
        .select("unique_id_l", "unique_id_r", error.alias("error"), "match_probability")


def linkage_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of audited records that the clusters get wrong, and whether rules, model or chained links are to blame."""
    records = pj.person_columns(spark, folder)
    threshold = md.threshold_for(records.count())
    scored = sinks.write_parquet(pj.score_pairs(spark, folder), output_dir(spark, "scored_pairs"))
    components = cl.connected_components(scored.where(F.col("match_probability") >= threshold), "unique_id_l", "unique_id_r")
    audited = records.join(read_table(spark, folder, "person_audit").where("person_no IS NOT NULL").select("unique_id", "person_no"), "unique_id")
    return disagreements(cl.attach_clusters(audited, components), scored, threshold)


def keep_ids(shares: DataFrame) -> DataFrame:
    """(old, new) pairs that hold when old ids are given to new clusters, most shared records first.

    ``shares`` has old, new and the number of records they have in common; ties
    go to the smaller old, then the smaller new id. A combination that is the
    first choice of both its ids holds whatever the others do, so all such
    combinations are taken at once, and then those among what is left.
    """
    spark, first = shares.sparkSession, F.struct(-F.col("records"), F.col("old"), F.col("new"))
    left, kept = sinks.write_parquet(shares.select("old", "new", "records"), output_dir(spark, "id_choices")), []
    while not left.isEmpty():
        choice = {side: left.groupBy(side).agg(F.min_by(other, first).alias("choice")).select(F.col(side), F.col("choice").alias(other))
                  for side, other in (("old", "new"), ("new", "old"))}
        kept.append(sinks.write_parquet(choice["old"].join(choice["new"], ["old", "new"]).select("old", "new"), output_dir(spark, "kept_ids")))
        left = sinks.write_parquet(left.join(kept[-1].select("old"), "old", "left_anti").join(kept[-1].select("new"), "new", "left_anti"),
                                   output_dir(spark, "id_choices"))
    return reduce(DataFrame.union, kept, shares.select("old", "new").limit(0))


def stable_cluster_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of a full run under the ids that were published for them, written as the new cluster map.

    Clusters that take no published id get a new one, unlike any that an
    earlier run gave out. A second table lists every
    published id that is no longer used, with the clusters its records are in.
    """
    components = cl.connected_components(pj.linked_pairs(spark, folder), "unique_id_l", "unique_id_r")
    clustered = cl.attach_clusters(pj.person_columns(spark, folder), components).withColumnRenamed("cluster_id", "new")
    records = sinks.write_parquet(clustered.join(_published(spark, folder).withColumnRenamed("cluster_id", "old"), "unique_id", "left"),
                                  output_dir(spark, "reclustered"))
    shares = records.where("old IS NOT NULL").groupBy("old", "new").agg(F.count(F.lit(1)).alias("records"))
    kept = sinks.write_parquet(keep_ids(shares).select("new", F.col("old").alias("kept_id")), output_dir(spark, "kept_ids"))
    fresh = F.concat(F.lit("new_"), F.sha2(F.concat(F.lit(uuid.uuid4().hex), "new"), 256))
    mapped = sinks.write_parquet(records.join(kept, "new", "left").select("unique_id", F.coalesce("kept_id", fresh).alias("cluster_id"), "kept_id", "old"),
                                 output_dir(spark, "stable_clusters"))
    retired = mapped.where("old IS NOT NULL").join(kept.select(F.col("kept_id").alias("old")), "old", "left_anti")
    sinks.write_parquet(retired.select(F.col("old").alias("retired_id"), "cluster_id").distinct(), output_dir(spark, "retired_cluster_ids"))
    return mapped.drop("old")


# ---------------------------------------------------------------- further comparisons and the review sheet

def _whole_text_levels(left: Column, right: Column) -> Column:
    given = cmp.jaro_winkler_levels(0.95, 0.8)
    return given(F.when(tx.trim_ws(left) != "", left), F.when(tx.trim_ws(right) != "", right))


def sound_and_text_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of name sounds, whole name, notes and web domain of every candidate pair."""
    raw = ["first_name", "last_name", "full_name", "website", "notes"]
    own = en.with_url_keys(en.with_phonetic_keys(en.with_name_keys(pj.person_columns(spark, folder, *raw))))
    levels = {"first_name_metaphone": cmp.exact_levels, "last_name_metaphone": cmp.exact_levels,
              "full_name": _whole_text_levels, "notes": _whole_text_levels, "url_domain": cmp.exact_levels}
    pairs = pj.candidate_pairs(spark, folder).select("unique_id_l", "unique_id_r")
    for side in "lr":
        pairs = pairs.join(own.select(F.col("unique_id").alias(f"unique_id_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in levels]),
                           f"unique_id_{side}")
    return pairs.select("unique_id_l", "unique_id_r", *[compare(F.col(f"{c}_l"), F.col(f"{c}_r")).cast("int").alias(f"gamma_{c}")
                                                         for c, compare in levels.items()])


def word_weighted_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity and level of whole names and notes of every candidate pair, by their words in any order, rare words counting more."""
    names = F.when(F.size(wd.words(F.col("full_name"))) > 0, wd.words(F.col("full_name"))) \
        .otherwise(wd.words(F.concat_ws(" ", "first_name", "last_name")))
    records = pj.person_columns(spark, folder, "first_name", "last_name", "full_name", "notes") \
        .select("unique_id", names.alias("name"), wd.words(F.col("notes")).alias("notes"))
    weighted = sinks.write_parquet(wd.with_rarity(records, "unique_id", ["name", "notes"]), output_dir(spark, "weighted_words"))
    pairs = pj.candidate_pairs(spark, folder).select("unique_id_l", "unique_id_r")
    for side in "lr":
        pairs = pairs.join(weighted.toDF(f"unique_id_{side}", f"name_{side}", f"notes_{side}"), f"unique_id_{side}")
    pairs = pairs.withColumns({f"{c}_similarity": wd.word_similarity(F.col(f"{c}_l"), F.col(f"{c}_r")) for c in ("name", "notes")})
    level = {c: wd.word_levels(F.col(f"{c}_l"), F.col(f"{c}_r"), F.col(f"{c}_similarity")) for c in ("name", "notes")}
    return pairs.select("unique_id_l", "unique_id_r", "name_similarity", level["name"].alias("gamma_name_words"),
                        "notes_similarity", level["notes"].alias("gamma_notes_words"))


def review_sheet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Uncertain pairs with both records side by side, as one CSV sheet for clerks; returned as read back."""
    records = persons(spark, folder)
    uncertain = pj.scored_pairs(spark, folder) \
        .where((F.col("match_probability") >= 0.75) & (F.col("match_probability") < md.threshold_for(records.count()))) \
        .select("match_probability", F.col("unique_id_l").alias("unique_id"), F.col("unique_id_r").alias("unique_id_dup1"))
    second = [f"{c}_dup1" for c in PERSON_COLUMNS]
    uncertain = sinks.write_parquet(uncertain, output_dir(spark, "uncertain_pairs"))
    sheet = uncertain.join(records, "unique_id").join(records.select(*PERSON_COLUMNS).toDF(*second), "unique_id_dup1") \
        .select("match_probability", *PERSON_COLUMNS, *second)
    # Pairs are scored by all tasks and written first; the one task of the sheet only merges sorted rows.
    order = [F.desc("match_probability"), "unique_id", "unique_id_dup1"]
    path = output_dir(spark, "review_sheet")
    quoting = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    sheet.orderBy(*order).coalesce(1).write.options(**quoting).csv(path)
    return spark.read.options(**quoting).schema(sheet.schema).csv(path)


# ---------------------------------------------------------------- reading text as any type

DATE_SHAPES = {"yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "MM/dd/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
               "dd-MM-yyyy": r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"}
TIME_SHAPES = {"yyyy-MM-dd HH:mm:ss": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
               "yyyy-MM-dd HH:mm": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd": DATE_SHAPES["yyyy-MM-dd"]}


def _read_shapes(value: Column, shapes: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(layout))) for layout, shape in shapes.items()])


def reading(value: Column, kind: T.DataType) -> Column:
    """A text read as a stored type, null where it has no such reading. Types without a rule of their own are cast."""
    number = ik.read_amount(value)
    if isinstance(kind, T.IntegralType):
        # Digits before the point, exact beyond the precision of a double; a number without any is zero.
        whole = F.regexp_extract(value, r"\A(-?[0-9]*)", 1)
        return F.when(number.isNotNull(), F.when(whole.isin("", "-"), F.lit(0).cast(kind)).otherwise(whole.try_cast(kind)))
    if isinstance(kind, T.BooleanType):
        return F.when(F.lower(value) == "true", True).when(F.lower(value) == "false", False)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return number.cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(number.isNotNull(), value.try_cast(kind))
    if isinstance(kind, T.DateType):
        return _read_shapes(value, DATE_SHAPES).cast(kind)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return _read_shapes(value, TIME_SHAPES).cast(kind)
    return value.try_cast(kind)


def read_as_types(values: DataFrame, column: str = "value") -> DataFrame:
    """``values`` with the reading of its text as whole number, number, truth value, date and timestamp; null where it has none."""
    kinds = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType()}
    return values.select(column, *[reading(F.col(column), kind).alias(f"as_{name}") for name, kind in kinds.items()])


def read_json_records(submitted: DataFrame, column: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of a stored ``schema`` out of JSON objects in a text column, and what could not be read.

    One record per object. Fields that are missing, null or unreadable are
    null, and fields that the schema does not know are passed over. The second
    table has column, value and submitted object of every unreadable field; an
    object that is no JSON counts as one such value, without a column.
    """
    parsed = submitted.select(F.col(column).alias("submitted"), F.try_parse_json(column).alias("object"))
    # Names go into the path in quotes, of the kind that they don't hold.
    quoted = {f.name: f'"{f.name}"' if "'" in f.name else f"'{f.name}'" for f in schema}
    raw = {name: F.try_variant_get("object", f"$[{key}]", "string") for name, key in quoted.items()}
    read = {f.name: raw[f.name] if isinstance(f.dataType, T.StringType) else reading(raw[f.name], f.dataType) for f in schema}
    failed = [F.when(raw[name].isNotNull() & read[name].isNull(), F.struct(F.lit(name).alias("column"), raw[name].alias("value"))) for name in read]
    failed.append(F.when(F.col("submitted").isNotNull() & F.col("object").isNull(), F.struct(F.lit(None).cast("string").alias("column"), F.col("submitted").alias("value"))))
    unreadable = parsed.select("submitted", F.explode(F.array_compact(F.array(*failed))).alias("f")).select("f.column", "f.value", "submitted")
    return parsed.select(*[value.alias(name) for name, value in read.items()]), unreadable


def conform_json(submitted: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """JSON objects read as records of a stored ``schema``; unreadable fields are set aside in a quarantine table."""
    records, unreadable = read_json_records(submitted, column, schema)
    sinks.write_parquet(unreadable, output_dir(submitted.sparkSession, "json_quarantine"))
    return records


def conform_any_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct submitted amount, zip and birth date and every last-seen text, read as each type a stored column may have."""
    submitted = read_table(spark, folder, "intake").select(F.explode(F.array("amount", "zip", "dob")).alias("value"))
    seen = read_table(spark, folder, "accounts").select(F.col("last_seen").alias("value"))
    return read_as_types(submitted.union(seen).where("value IS NOT NULL").distinct())
