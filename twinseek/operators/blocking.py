"""Blocking: candidate rules, their pair counts and the candidate pairs.

A blocking rule names key columns; two records agree on it when every key is
non-null on both and equal. The operators here never build pairs to count
them, and build pairs for all rules in one shuffle:

* every record is exploded into one row per rule it can take part in, with
  the rule's keys packed into fixed key slots;
* pair counts are a group-by on (rule, keys) with map-side combine;
* pairs are one equi-join on (rule, keys, bucket pair). Blocks larger than
  ``max_block`` records are split into hashed buckets and joined bucket
  pair by bucket pair, so one hot key (a placeholder e-mail) is spread over
  many tasks instead of landing in one;
* a pair found by several rules is kept once, by the first rule, with a
  filter on the carried keys instead of a second shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Records per bucket of an oversized block; a bucket pair then costs at most
# about MAX_BLOCK**2 comparisons in one task.
MAX_BLOCK = 2000


@dataclass(frozen=True)
class Rule:
    """A named blocking rule over key columns."""

    name: str
    keys: tuple[str, ...]


def agree(rule: Rule, left: str = "{}_l", right: str = "{}_r") -> Column:
    """Both sides have every key of ``rule`` non-null and equal."""
    conds = [F.col(left.format(k)).isNotNull() & F.col(right.format(k)).isNotNull()
             & (F.col(left.format(k)) == F.col(right.format(k))) for k in rule.keys]
    return reduce(lambda a, b: a & b, conds)


def _filled(keys: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def rule_rows(records: DataFrame, rules: list[Rule], id_col: str, payload: list[str]) -> DataFrame:
    """One row per (record, rule) whose keys are all filled: _rule, _k0.., _id and payload."""
    width = max(len(r.keys) for r in rules)
    entries = []
    for idx, r in enumerate(rules):
        slots = [F.col(k).cast("string") for k in r.keys] + [F.lit("")] * (width - len(r.keys))
        entry = F.struct(F.lit(idx).alias("_rule"), *[s.alias(f"_k{i}") for i, s in enumerate(slots)])
        entries.append(F.when(_filled(r.keys), entry))
    exploded = records.select(F.explode(F.array(*entries)).alias("_e"), F.col(id_col).alias("_id"),
                              *[F.col(c) for c in payload])
    return exploded.where(F.col("_e").isNotNull()).select("_e.*", "_id", *payload)


def key_columns(rules: list[Rule]) -> list[str]:
    width = max(len(r.keys) for r in rules)
    return ["_rule"] + [f"_k{i}" for i in range(width)]


def block_sizes(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Records per block: one row per (rule, key values)."""
    return rows.groupBy(*key_columns(rules)).agg(F.count(F.lit(1)).alias("records"))


def block_counts(records: DataFrame, rules: list[Rule]) -> DataFrame:
    """Records per block, as (_rule, records), for counts that don't show the blocks' keys.

    Blocks are told apart by 128 bits of hashes, so a record costs the shuffle
    and its aggregate the same few bytes for a rule of many long keys.
    """
    entries = []
    for idx, r in enumerate(rules):
        keys = [F.col(k).cast("string") for k in r.keys]
        entry = F.struct(F.lit(idx).alias("_rule"), F.xxhash64(*keys).alias("_block"), F.xxhash64(F.lit(idx + 1), *keys).alias("_more"))
        entries.append(F.when(_filled(r.keys), entry))
    rows = records.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("_e.*")
    return rows.groupBy("_rule", "_block", "_more").agg(F.count(F.lit(1)).alias("records")).select("_rule", "records")


def rule_pair_counts(records: DataFrame, rules: list[Rule], id_col: str = "unique_id") -> DataFrame:
    """Pairs each rule would produce: Σ n(n-1)/2 over its blocks, without building pairs."""
    sizes = block_counts(records, rules)
    per_rule = sizes.groupBy("_rule").agg(F.sum(F.col("records") * (F.col("records") - 1) / 2).cast("long")
                                          .alias("comparisons"))
    names = records.sparkSession.createDataFrame([(i, r.name) for i, r in enumerate(rules)], "_rule int, rule string")
    return (names.join(per_rule, "_rule", "left")
            .select("rule", F.coalesce("comparisons", F.lit(0)).cast("long").alias("comparisons")))


def salted_self_join(rows: DataFrame, keys: list[str], payload: list[str], max_block: int) -> DataFrame:
    """Self-join of rule rows on ``keys``: each unordered pair of distinct ids per block, split when hot.

    Returns ``_rule``, ``_id_l``, ``_id_r`` (in either order) and payload as ``<c>_l`` / ``<c>_r``.
    """
    hot = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > max_block)
           .select(*keys, F.ceil(F.col("records") / F.lit(max_block)).cast("int").alias("_buckets")))
    # Rows of other blocks are dealt by their keys alone, so one shuffle serves both sides of the join.
    few = rows.join(hot, keys, "left_anti").select(*keys, "_id", *payload)
    met = _side(few, "l", payload).join(_side(few, "r", payload), keys).where(F.col("_id_l") < F.col("_id_r"))
    many = rows.join(hot, keys).withColumn("_b", F.pmod(F.xxhash64(F.col("_id")), F.col("_buckets")).cast("int"))
    # A record in bucket b meets buckets b..B-1 as the left side and 0..b as the right side.
    left = many.select(*keys, F.col("_b").alias("_i"), F.explode(F.sequence(F.col("_b"), F.col("_buckets") - 1)).alias("_j"),
                       F.col("_id").alias("_id_l"), *[F.col(c).alias(f"{c}_l") for c in payload])
    right = many.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"), F.col("_b").alias("_j"),
                        F.col("_id").alias("_id_r"), *[F.col(c).alias(f"{c}_r") for c in payload])
    return left.join(right, keys + ["_i", "_j"]).where(
        (F.col("_id_l") != F.col("_id_r")) & ((F.col("_i") < F.col("_j")) | (F.col("_id_l") < F.col("_id_r")))).drop("_i", "_j").unionByName(met)


def _ordered(id_col: str, payload: list[str]) -> list[Column]:
    """Columns of a joined pair, both sides exchanged where needed so that the smaller id is on the left."""
    swap = F.col("_id_l") > F.col("_id_r")
    cols = [F.least("_id_l", "_id_r").alias(f"{id_col}_l"), F.greatest("_id_l", "_id_r").alias(f"{id_col}_r"), F.col("match_key")]
    for c in payload:
        cols.append(F.when(swap, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_l"))
        cols.append(F.when(swap, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_r"))
    return cols


def pairs(records: DataFrame, rules: list[Rule], id_col: str = "unique_id", payload: list[str] | None = None,
          max_block: int = MAX_BLOCK) -> DataFrame:
    """Each unordered pair of distinct records agreeing on any rule, once.

    Columns: ``{id}_l < {id}_r``, ``match_key`` (0-based index of the first
    rule the pair agrees on) and every payload column as ``<c>_l`` / ``<c>_r``.
    Rule keys are always carried so that later rules can drop pairs an
    earlier rule already produced. Expects one row per record.
    """
    payload = list(dict.fromkeys((payload or []) + [k for r in rules for k in r.keys if k != id_col]))
    rows = rule_rows(records, rules, id_col, payload)
    joined = salted_self_join(rows, key_columns(rules), payload, max_block).withColumnRenamed("_rule", "match_key")
    out = joined.select(*_ordered(id_col, payload))
    for idx, r in enumerate(rules[:-1]):
        out = out.where((F.col("match_key") <= idx) | ~agree(r))
    return out


def group_pairs(rows: DataFrame, rules: list[Rule], id_col: str, max_block: int = MAX_BLOCK) -> DataFrame:
    """Pairs of distinct ids agreeing on any rule when an id may span several rows.

    Two ids agree on a rule when some row of each has all keys filled and
    equal. Rule rows are made distinct per (rule, keys, id) first; a pair met
    through several rows or rules is reduced to one row with its first rule.
    """
    rr = rule_rows(rows, rules, id_col, []).distinct()
    joined = salted_self_join(rr, key_columns(rules), [], max_block)
    return (joined.select(F.least("_id_l", "_id_r").alias(f"{id_col}_l"), F.greatest("_id_l", "_id_r").alias(f"{id_col}_r"),
                          "_rule")
            .groupBy(f"{id_col}_l", f"{id_col}_r").agg(F.min("_rule").cast("int").alias("match_key")))


# Most key values of one id under a rule whose subsets are counted; ids with more are paired.
MAX_KEYS = 8


def group_pair_counts(rows: DataFrame, rules: list[Rule], id_col: str, max_keys: int = MAX_KEYS) -> DataFrame:
    """Distinct id pairs per rule when an id may span several rows, counted without building pairs.

    An id has a set of key values under each rule. Two ids that share c > 0 of
    them have 2^c - 1 non-empty sets of values in common, and odd sets outnumber
    even ones by exactly one. So the signed pair counts over all such sets add
    up to one for each pair, however many values it shares. Ids with more than
    ``max_keys`` values would have too many sets: just their pairs are built.
    """
    keys = key_columns(rules)
    rr = rule_rows(rows, rules, id_col, []).distinct()
    wide = rr.groupBy("_rule", "_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > max_keys).select("_rule", "_id")
    narrow = rr.join(wide, ["_rule", "_id"], "left_anti").groupBy("_rule", "_id") \
        .agg(F.array_sort(F.collect_list(F.struct(*keys[1:]))).alias("values"))
    subsets = F.transform(F.sequence(F.lit(1), F.expr("(1 << size(values)) - 1")), lambda mask: F.filter(
        "values", lambda _, i: F.call_function("getbit", mask, i) == 1))
    sizes = narrow.select("_rule", F.explode(subsets).alias("shared")).groupBy("_rule", "shared").agg(F.count(F.lit(1)).alias("n"))
    counted = sizes.groupBy("_rule").agg(F.expr("sum(if(size(shared) % 2 = 1, 1, -1) * (n * (n - 1) div 2))").alias("comparisons"))
    # Two wide ids meet from both sides and count from the smaller one only.
    a = rr.join(wide, ["_rule", "_id"]).withColumnRenamed("_id", "a")
    b = rr.join(wide.withColumn("both", F.lit(True)), ["_rule", "_id"], "left").withColumnRenamed("_id", "b")
    built = a.join(b, keys).where((F.col("a") != F.col("b")) & (F.col("both").isNull() | (F.col("a") < F.col("b")))) \
        .select("_rule", "a", "b").distinct().groupBy("_rule").agg(F.count(F.lit(1)).alias("comparisons"))
    total = counted.union(built).groupBy("_rule").agg(F.sum("comparisons").alias("comparisons"))
    names = rows.sparkSession.createDataFrame([(i, r.name) for i, r in enumerate(rules)], "_rule int, rule string")
    return names.join(total, "_rule", "left").select("rule", F.coalesce("comparisons", F.lit(0)).cast("long").alias("comparisons"))


def _side(rows: DataFrame, side: str, payload: list[str]) -> DataFrame:
    """Rule rows with the id and payload named for one side of a pair."""
    return rows.withColumnsRenamed({c: f"{c}_{side}" for c in ["_id", *payload]})


def grid_join(left: DataFrame, right: DataFrame, keys: list[str], max_block: int) -> DataFrame:
    """Inner join on ``keys``, with blocks that are large on either side cut into a grid of bucket pairs.

    ``left`` has its row ids in ``_id_l``, ``right`` in ``_id_r``.
    """
    sizes = [side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / max_block).cast("int").alias(name)) for side, name in ((left, "_rows"), (right, "_columns"))]
    hot = sizes[0].join(sizes[1], keys).where("_rows > 1 OR _columns > 1")

    def dealt(side: DataFrame, id_col: str, own: str, other: str, at: str, over: str) -> DataFrame:
        return side.join(hot, keys, "left").withColumn(at, F.pmod(F.xxhash64(id_col), F.coalesce(own, F.lit(1)))) \
            .withColumn(over, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1))).drop("_rows", "_columns")

    return dealt(left, "_id_l", "_rows", "_columns", "_i", "_j").join(
        dealt(right, "_id_r", "_columns", "_rows", "_j", "_i"), [*keys, "_i", "_j"]).drop("_i", "_j")


def _first_rule_only(joined: DataFrame, rules: list[Rule]) -> DataFrame:
    """Pairs joined on rule rows, each kept under the first rule it agrees on, which ``match_key`` names."""
    out = joined.withColumnRenamed("_rule", "match_key").drop(*key_columns(rules)[1:])
    for idx, r in enumerate(rules[:-1]):
        out = out.where((F.col("match_key") <= idx) | ~agree(r))
    return out


def _with_keys(payload: list[str], rules: list[Rule]) -> list[str]:
    return list(dict.fromkeys(payload + [k for r in rules for k in r.keys]))


def link_pairs(left: DataFrame, right: DataFrame, rules: list[Rule], left_id: str, right_id: str,
               payload: list[str], max_block: int = MAX_BLOCK) -> DataFrame:
    """Pairs (left record, right record) agreeing on any rule, once, tagged with the first rule.

    Both inputs carry the same key and payload columns; output columns are
    ``left_id``, ``right_id``, ``match_key`` and payload as ``<c>_l`` / ``<c>_r``.
    A key that many records of either side share (a placeholder phone number)
    is spread over many tasks.
    """
    payload = _with_keys(payload, rules)
    joined = grid_join(_side(rule_rows(left, rules, left_id, payload), "l", payload),
                        _side(rule_rows(right, rules, right_id, payload), "r", payload), key_columns(rules), max_block)
    return _first_rule_only(joined, rules).withColumnsRenamed({"_id_l": left_id, "_id_r": right_id})


def write_index(records: DataFrame, rules: list[Rule], id_col: str, payload: list[str], table: str,
                max_block: int = MAX_BLOCK) -> None:
    """Add records to a stored blocking index, the managed table ``table``, made when it doesn't exist.

    The index holds a row for every rule a record takes part in, in buckets by
    rule, keys and part, so that later records find their blocks without a
    shuffle of the index. There are as many buckets as the session has shuffle
    partitions when the table is made. A large block has several parts.
    """
    keys, payload = key_columns(rules), _with_keys(payload, rules)
    rows = rule_rows(records, rules, id_col, payload)
    hot = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / max_block).alias("_parts")).where("_parts > 1")
    rows = rows.join(hot, keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)).cast("long")) \
        .withColumn("_part", F.pmod(F.xxhash64("_id"), F.col("_parts")))
    spark = records.sparkSession
    if spark.catalog.tableExists(table):
        rows.select(spark.table(table).columns).write.insertInto(table)
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(buckets, *keys, "_part").write.format("parquet").bucketBy(buckets, *keys, "_part").saveAsTable(table)


def index_pairs(new: DataFrame, table: str, rules: list[Rule], id_col: str, payload: list[str], max_block: int = MAX_BLOCK) -> DataFrame:
    """Pairs of a new record and an indexed one agreeing on any rule, in the form of ``pairs``.

    Only the new records are shuffled, to the buckets of the index. Keys that
    more than ``max_block`` new records share are few; their blocks are taken
    out of the index and compared in a grid of bucket pairs. Expects new
    records that the index doesn't hold.
    """
    keys, payload = key_columns(rules), _with_keys(payload, rules)
    index, rows = new.sparkSession.table(table), rule_rows(new, rules, id_col, payload)
    crowded = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_block).select(*keys)
    parts = index.where("_parts > 1").groupBy(*keys).agg(F.max("_parts").alias("_parts"))
    few = rows.join(crowded, keys, "left_anti").join(parts, keys, "left") \
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    stored = _side(index.drop("_parts"), "r", payload)
    joined = _side(few, "l", payload).join(stored, [*keys, "_part"]).drop("_part").unionByName(
        grid_join(_side(rows.join(crowded, keys, "left_semi"), "l", payload), stored.drop("_part").join(crowded, keys, "left_semi"), keys, max_block))
    return _first_rule_only(joined, rules).select(*_ordered(id_col, payload))


def key_shares(records: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule its keys, the smallest non-null share among them, and validity (share > 0.3).

    All shares come from one aggregate over the records.
    """
    columns = sorted({k for r in rules for k in r.keys})
    agg = records.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in columns])
    shares = agg.select(*[F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).otherwise(F.lit(0.0)).alias(c)
                          for c in columns])
    per_rule = [F.struct(F.lit(r.name).alias("rule"),
                         F.array(*[F.lit(k) for k in r.keys]).alias("keys"),
                         F.least(*[F.col(k) for k in r.keys]).cast("double").alias("min_share") if len(r.keys) > 1
                         else F.col(r.keys[0]).cast("double").alias("min_share"))
                for r in rules]
    return (shares.select(F.explode(F.array(*per_rule)).alias("r")).select("r.*")
            .withColumn("valid", F.col("min_share") > F.lit(0.3)))


def select_rules(counts: DataFrame, n_records: Column | int, keep: int = 5) -> DataFrame:
    """Reason and keep flag for every counted rule.

    ``counts`` has rule, comparisons. Selected rules (affordable counts) are
    ordered by (comparisons, rule); beyond ``keep`` of them the middle slice
    is kept. With none selected, the rule nearest the ideal count is kept, or
    the first rule by name when every count is zero.
    """
    n = F.lit(n_records) if isinstance(n_records, int) else n_records
    low = F.greatest(F.lit(100), F.floor(n * 0.0001))
    high = F.least(F.lit(10 ** 9), F.lit(2 * 10 ** 7) * F.greatest(F.lit(1), F.floor(n / 10 ** 6)))
    ideal = F.greatest(F.lit(10 ** 6), F.floor(n * 0.001))
    c = F.col("comparisons")
    reason = (F.when(c == 0, "zero_comparisons").when(c < low, "too_few_comparisons")
              .when(c > high, "too_many_comparisons").otherwise("selected"))
    scored = counts.withColumn("reason", reason).withColumn("_ideal", ideal)
    everything = Window.partitionBy(F.lit(1))
    sel_order = Window.partitionBy("reason").orderBy("comparisons", "rule")
    near_order = Window.partitionBy((c > 0).alias("_pos")).orderBy(F.abs(c - F.col("_ideal")), "comparisons", "rule")
    name_order = Window.partitionBy(F.lit(1)).orderBy("rule")
    scored = (scored.withColumn("_k", F.sum(F.when(F.col("reason") == "selected", 1).otherwise(0)).over(everything))
              .withColumn("_pos_count", F.sum(F.when(c > 0, 1).otherwise(0)).over(everything))
              .withColumn("_sel_rank", F.row_number().over(sel_order) - 1)
              .withColumn("_near_rank", F.row_number().over(near_order) - 1)
              .withColumn("_name_rank", F.row_number().over(name_order) - 1))
    start = F.when(F.col("_k") > keep, F.floor((F.col("_k") - keep) / 2)).otherwise(F.lit(0))
    kept = (F.when(F.col("_k") > 0, (F.col("reason") == "selected") & (F.col("_sel_rank") >= start)
                   & (F.col("_sel_rank") < start + keep))
            .when(F.col("_pos_count") > 0, (c > 0) & (F.col("_near_rank") == 0))
            .otherwise(F.col("_name_rank") == 0))
    return scored.select("rule", "comparisons", "reason", kept.alias("kept"))


def block_skew(records: DataFrame, rules: list[Rule], top: int = 20, id_col: str = "unique_id") -> DataFrame:
    """The ``top`` largest blocks per rule, ranked by size then key text."""
    rows = rule_rows(records, rules, id_col, [])
    width = max(len(r.keys) for r in rules)
    sizes = block_sizes(rows, rules)
    parts = [F.col(f"_k{i}") for i in range(width)]
    names = records.sparkSession.createDataFrame([(i, r.name, len(r.keys)) for i, r in enumerate(rules)],
                                                 "_rule int, rule string, _width int")
    keyed = sizes.join(F.broadcast(names), "_rule").withColumn(
        "block_key", F.array_join(F.slice(F.array(*parts), 1, F.col("_width")), "|"))
    w = Window.partitionBy("rule").orderBy(F.col("records").desc(), F.col("block_key"))
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("rule", F.col("rank").cast("int"), "block_key", F.col("records").cast("long"),
                         F.expr("records * (records - 1) div 2").alias("comparisons"))
