"""Mix text sources to target weights, spread over output shards.

Each source's documents stand in a random but fixed order, and their words
form one line.  The mix walks that line from its start, again and again where
the target is larger than the source, until it has the target's words; only
the last document can be cut.  The line is dealt out in blocks.  A tree
decides how many block draws of each source every shard gets: a node halves
its shards and draws, without replacement, which of its block draws go left,
so that the counts follow the multivariate hypergeometric law and add up
exactly.  Shards then take disjoint runs of each source's permuted draws and
shuffle their documents locally.

Everything is built-in DataFrame functions; all randomness is hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import cut_lineage

#: One word: characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents per window when words are summed along a source's line.
STRETCH = 20_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """One row per source: its place, size, documents and target.

    Sources in order of their code points, null last, take the weights in
    turn and share the words of all.  A target stops at ``most`` times its
    source's size, and what is left over is shared out again by weight.

    With the sources ordered by size over weight, those at their limit come
    first, so running sums over the small table of sources find the level at
    which the others stand.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("all", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.col("open"))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("target", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(level * F.col("weight")))
        .select("source", "place", "source_size", "documents", "target")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``quotas`` (one row, an array of block draws per source) to the shards.

    Returns ``shard`` and ``quotas``.  Each level of the tree halves every
    node: its draws are taken one by one, and each goes left with the chance
    of the left half's free places among all free places.
    """
    chance = f"(xxhash64({seed}, first, shards, size(a.out), i) & 4503599627370495) / 4503599627370496D"
    one_source = f"""
        aggregate(if(q = 0, cast(array() as array<bigint>), sequence(1L, q)),
            named_struct('places', a.places, 'rest', a.rest, 'taken', 0L),
            (b, i) -> if({chance} * b.rest < b.places,
                named_struct('places', b.places - 1, 'rest', b.rest - 1, 'taken', b.taken + 1),
                named_struct('places', b.places, 'rest', b.rest - 1, 'taken', b.taken)))"""
    left = f"""
        aggregate(quotas,
            named_struct('places', (total * (shards div 2)) div shards, 'rest', total, 'out', cast(array() as array<bigint>)),
            (a, q) -> transform(array({one_source}), r -> named_struct(
                'places', r.places, 'rest', r.rest, 'out', concat(a.out, array(r.taken))))[0],
            a -> a.out)"""
    nodes = quotas.selectExpr("0L as first", f"{shards}L as shards", "quotas")
    for _ in range((shards - 1).bit_length()):
        halves = (
            nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)"))
            .withColumn("left", F.expr(f"if(shards = 1, quotas, {left})"))
            .selectExpr(
                """inline(if(shards = 1, array(named_struct('first', first, 'shards', shards, 'quotas', quotas)), array(
                    named_struct('first', first, 'shards', shards div 2, 'quotas', left),
                    named_struct('first', first + shards div 2, 'shards', shards - shards div 2,
                        'quotas', zip_with(quotas, left, (q, l) -> q - l)))))"""
            )
        )
        nodes = cut_lineage(halves)
    return nodes.selectExpr("first as shard", "quotas")


def plan_mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most: int = 3,
    block_words: int = 100_000,
    shard_words: int = 2_000_000,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not
    read.  Returns per row ``doc_id``, ``size`` (its words), ``source_size``,
    ``target`` (of its source, in words), ``taken`` (words the mix takes,
    repeats counted) and ``draws``, an array of ``shard``, ``pass`` and
    ``words``, one for each time the document is drawn.

    A null text has size 0 and is never drawn.  A null source is a source of
    its own.  Repeated rows are documents of their own.  The same rows and
    seed give the same mix.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        )
    )
    sources = cut_lineage(
        source_targets(sized, weights, most)
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("rest_blocks", F.ceil(F.col("rest") / block_words))
    )
    total = sources.agg(F.sum("words")).first()[0] or 0
    shards = max(1, -(-total // shard_words))

    # Draws per source in an array by place, dealt to shards by the tree.
    quotas = sources.withColumn("q", F.col("passes") * F.col("blocks") + F.col("rest_blocks")).agg(
        F.expr("transform(array_sort(collect_list(named_struct('place', place, 'q', q))), x -> x.q)").alias("quotas")
    )
    dealt = split_quotas(quotas, shards, seed).selectExpr("shard", "posexplode(quotas) as (place, q)")
    until = F.sum("q").over(Window.partitionBy("place").orderBy("shard"))
    dealt = dealt.withColumn("until", until).where("q > 0")
    places = dealt.selectExpr("place", "shard", "explode(sequence(until - q + 1, until)) as turn")
    draws = sources.where("words > 0").selectExpr(
        "place", "blocks", "rest_blocks", "passes", "explode(sequence(0L, passes)) as pass"
    )
    draws = draws.withColumn("n", F.expr("if(pass < passes, blocks, rest_blocks)")).where("n > 0")
    draws = draws.selectExpr("place", "pass", "explode(sequence(0L, n - 1)) as block")
    permuted = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 1), "place", "pass", "block"), "pass", "block")
    blocks = (
        draws.withColumn("turn", F.row_number().over(permuted).cast("long"))
        .join(places, ["place", "turn"])
        .groupBy("place", "block")
        .agg(F.map_from_entries(F.collect_list(F.struct("pass", "shard"))).alias("shards"))
    )

    # Where each document starts on its source's line: sums within stretches, then of whole stretches.
    line = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .drop("source", "target")
        .withColumn("stretch", F.expr(f"floor(shiftrightunsigned(order, 11) / 9007199254740992D * ceil(documents / {STRETCH}D))"))
    )
    ends = Window.partitionBy("place").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        line.groupBy("place", "stretch")
        .agg(F.sum("size").alias("sum"))
        .withColumn("ahead", F.coalesce(F.sum("sum").over(ends), F.lit(0)))
        .drop("sum")
    )
    within = Window.partitionBy("place", "stretch").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        line.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["place", "stretch"])
        .withColumn("start", F.col("start") + F.col("ahead"))
        .withColumn("last", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start"))))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("last"))
        # Rows that are never drawn look up no block; they are spread out instead of meeting in one task.
        .withColumn("block", F.expr(f"if(taken > 0, start div {block_words}, -1 - (order & 65535))"))
    )
    return (
        placed.join(blocks, ["place", "block"], "left")
        .withColumn(
            "draws",
            F.expr(
                """filter(transform(sequence(0L, passes), p -> named_struct(
                    'shard', shards[p], 'pass', p, 'words', if(p < passes, size, last))), d -> d.words > 0)"""
            ),
        )
        .join(F.broadcast(sources.select("place", "target")), "place")  # one row a source
        .select("doc_id", "size", "source_size", "target", "taken", "draws")
    )


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed documents, shard by shard in shuffled order, with the columns of ``docs`` and ``shard``.

    ``options`` are those of :func:`plan_mix`.  A document drawn several
    times comes several times.  The one document at which a source reaches
    its target is cut after the last word that is taken.  Rows that repeat an
    id all follow the draws of one of them.
    """
    plan = plan_mix(docs, seed=seed, **options).where("taken > 0").dropDuplicates(["doc_id"])
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("draws").alias("_draws"))
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(plan["_id"])).withColumn("_draw", F.explode("_draws"))
    cut = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), F.col("_draw.words").cast("int")), ""
    )
    return (
        taken.withColumn("text", F.when(F.col("_draw.words") < F.col("_size"), cut).otherwise(F.col("text")))
        .withColumn("shard", F.col("_draw.shard"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 2), "shard", "doc_id", "_draw.pass"))
        .repartition("shard")
        .sortWithinPartitions("shard", "_order")
        .drop("_id", "_size", "_draws", "_draw", "_order")
    )
