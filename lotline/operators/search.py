"""Shopper searches against the consumer inventory, with loan quotes.

A search filters by make, state and model (equality, the model by whole-word
prefix) and by price range and maximum mileage, each optional. The plan never
pairs a search with every vehicle of its make or state:

1. Each vehicle is keyed once per filter pattern the searches use (which of
   make / state / model they set), the model by each of its whole-word
   prefixes, so make, state and model become one equality key ``gkey``.
2. Vehicles are ranked within their key by (price, mileage, vin) with the
   range-partitioned ordered scan, so a key holding a large share of the
   inventory is still spread over many tasks.
3. An as-of pass over vehicles and search bounds (same ordered scan, carrying
   the last vehicle rank seen) gives every search the exact rank interval of
   its price range.
4. The first page joins (key, rank) in a rank window that starts at the
   interval and doubles (80, 160, ...) only for searches that still lack twenty
   matches after the mileage filter. Remaining filters (mileage, NULL prices)
   are applied to these candidates, so the answer is exact.
5. Counts don't look at single vehicles: running totals by mileage over blocks
   of ranks answer for a whole interval (``count_within_mileage``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.finance import financed_amount, loan_payment
from lotline.functions.text import trim_spaces
from lotline.operators.sequences import SEQ, running_totals, with_previous
from lotline.sources.store import ensure_checkpoint_dir

PAGE_SIZE = 20

# Bits of a search's filter pattern.
MAKE, STATE, MODEL = 1, 2, 4
SEP = "\u001f"

#: Blocks of vehicle ranks hold up to 2 ** (RANK_LEVELS - 1) vehicles.
RANK_LEVELS = 40


def _norm(c: Column) -> Column:
    return F.lower(trim_spaces(c))


def _pattern() -> Column:
    return (
        F.when(F.col("make").isNotNull(), F.lit(MAKE)).otherwise(0)
        + F.when(F.col("state").isNotNull(), F.lit(STATE)).otherwise(0)
        + F.when(F.col("model").isNotNull(), F.lit(MODEL)).otherwise(0)
    )


def _gkey(pattern: Column, make: Column, state: Column, model: Column) -> Column:
    def part(bit: int, value: Column) -> Column:
        return F.when(pattern.bitwiseAND(F.lit(bit)) != 0, value).otherwise(F.lit(""))

    # NULL in a used part makes the whole key NULL, so it matches nothing.
    return F.concat(pattern.cast("string"), F.lit(SEP), part(MAKE, make), F.lit(SEP),
                    part(STATE, state), F.lit(SEP), part(MODEL, model))


def search_keys(searches: DataFrame) -> DataFrame:
    """Searches with their equality key and range filters."""
    return searches.select(
        "search_id",
        _gkey(_pattern(), _norm(F.col("make")), _norm(F.col("state")), _norm(F.col("model"))).alias("gkey"),
        F.col("min_price").alias("s_min_price"),
        F.col("max_price").alias("s_max_price"),
        F.col("max_mileage").alias("s_max_mileage"),
    )


def _word_prefixes(text: Column, max_words: Column) -> Column:
    """``text`` cut before each space (whole-word prefixes) and ``text`` itself, up to ``max_words`` words."""
    words = F.split(text, " ")
    n = F.least(F.size(words), max_words)
    cuts = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(words, 1, i), " "))
    return F.array_distinct(F.concat(cuts, F.array(text)))


def keyed_vehicles(inventory: DataFrame, searches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each vehicle once per filter pattern in use (and per model prefix), with its key.

    ``carry`` names further columns that the rows keep.
    """
    patterns = searches.select(F.sort_array(F.collect_set(_pattern()))).scalar()
    max_words = searches.select(F.max(F.size(F.split(_norm(F.col("model")), " ")))).scalar()
    vehicles = inventory.select(
        "vin", "listing_id", "listing_price", "mileage",
        _norm(F.col("make")).alias("v_make"), _norm(F.col("state")).alias("v_state"),
        _norm(F.col("model")).alias("v_model"),
        max_words.alias("max_words"),
        *carry,
    )
    per_pattern = vehicles.select("*", F.explode(patterns).alias("pattern"))
    model_keys = F.when(
        F.col("pattern").bitwiseAND(F.lit(MODEL)) != 0,
        _word_prefixes(F.col("v_model"), F.coalesce(F.col("max_words"), F.lit(1))),
    ).otherwise(F.array(F.lit("")))
    per_model = per_pattern.select("*", F.explode(model_keys).alias("model_key"))
    return per_model.select(
        _gkey(F.col("pattern"), F.col("v_make"), F.col("v_state"), F.col("model_key")).alias("gkey"),
        "vin", "listing_id", "listing_price", "mileage", *carry,
    ).where(F.col("gkey").isNotNull())


def _vehicle_order() -> list[Column]:
    return [F.asc_nulls_last("listing_price"), F.asc_nulls_last("mileage"), F.asc("vin")]


def ranked_vehicles(keyed: DataFrame) -> DataFrame:
    """Vehicles with ``vrank``: position within their key by (price, mileage, vin)."""
    return with_previous(keyed, "gkey", _vehicle_order(), []).withColumnRenamed(SEQ, "vrank")


def rank_intervals(ranked: DataFrame, keys: DataFrame) -> DataFrame:
    """Per search: [r_lo, r_hi], the ranks of its key whose prices can meet its range.

    Search bounds are placed among the vehicles (a lower bound before vehicles
    of equal price, an upper bound after them) and pick up the last vehicle
    rank seen before them.
    """
    vehicles = ranked.select(
        "gkey", F.col("listing_price").alias("_price"), F.lit(1).alias("_kind"),
        "mileage", "vin", F.lit(None).cast("bigint").alias("search_id"), F.col("vrank").alias("_vrank"),
    )

    def bound(price: str, kind: int) -> DataFrame:
        return keys.select(
            "gkey", F.col(price).alias("_price"), F.lit(kind).alias("_kind"),
            F.lit(None).cast("bigint").alias("mileage"), F.lit(None).cast("string").alias("vin"),
            "search_id", F.lit(None).cast("bigint").alias("_vrank"),
        ).where(F.col(price).isNotNull())

    mixed = vehicles.unionByName(bound("s_min_price", 0)).unionByName(bound("s_max_price", 2))
    order = [F.asc_nulls_last("_price"), F.asc("_kind"), F.asc_nulls_last("mileage"),
             F.asc_nulls_last("vin"), F.asc_nulls_last("search_id")]
    located = with_previous(mixed, "gkey", order, [], fill=["_vrank"]).where(F.col("_kind") != 1)
    before = located.groupBy("search_id").agg(
        F.max(F.when(F.col("_kind") == 0, F.coalesce(F.col("last__vrank"), F.lit(0)))).alias("below_lo"),
        F.max(F.when(F.col("_kind") == 2, F.coalesce(F.col("last__vrank"), F.lit(0)))).alias("upto_hi"),
    )
    sizes = ranked.groupBy("gkey").agg(F.max("vrank").alias("group_size"))
    return keys.join(sizes, "gkey", "left").join(before, "search_id", "left").select(
        "search_id", "gkey", "s_min_price", "s_max_price", "s_max_mileage",
        (F.coalesce(F.col("below_lo"), F.lit(0)) + 1).alias("r_lo"),
        F.when(F.col("s_max_price").isNull(), F.coalesce(F.col("group_size"), F.lit(0)))
        .otherwise(F.coalesce(F.col("upto_hi"), F.lit(0))).alias("r_hi"),
    )


def _candidates(intervals: DataFrame, ranked: DataFrame, first: Column, last: Column) -> DataFrame:
    """Vehicles of each search's key with rank in [first, last], exact filters applied."""
    ranks = intervals.where(first <= last).select(
        "search_id", "gkey", "s_min_price", "s_max_price", "s_max_mileage",
        F.explode(F.sequence(first, last)).alias("vrank"),
    )
    joined = ranks.join(ranked, ["gkey", "vrank"])
    price_ok = (F.col("s_min_price").isNull() | (F.col("listing_price") >= F.col("s_min_price"))) & (
        F.col("s_max_price").isNull() | (F.col("listing_price") <= F.col("s_max_price"))
    )
    mileage_ok = F.col("s_max_mileage").isNull() | (F.col("mileage") <= F.col("s_max_mileage"))
    return joined.where(price_ok & mileage_ok).select(
        "search_id", "vin", "listing_id", "listing_price", "mileage", "vrank"
    )


def _prepared(searches: DataFrame, inventory: DataFrame):
    ensure_checkpoint_dir(searches.sparkSession)
    keyed = keyed_vehicles(inventory, searches).checkpoint()
    ranked = ranked_vehicles(keyed).checkpoint()
    intervals = rank_intervals(ranked, search_keys(searches)).checkpoint()
    return ranked, intervals


def first_page(matches: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` cheapest matches per search (ties: lower mileage, then vin)."""
    w = Window.partitionBy("search_id").orderBy(
        F.asc_nulls_last("listing_price"), F.asc_nulls_last("mileage"), F.asc("vin")
    )
    ranked = matches.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= size).select(
        "search_id", "vin", "listing_id", "listing_price", "mileage", F.col("position").cast("int")
    )


def search_inventory(searches: DataFrame, inventory: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Each search's first page, reading only as many ranks as it needs.

    Round i reads ranks [start, start + width) of every search still short of
    ``size`` matches, starting with width ``4 * size`` (the mileage filter
    usually removes some candidates) and doubling; a search stops when it has
    ``size`` matches or its interval is exhausted.
    """
    ranked, intervals = _prepared(searches, inventory)
    pending = intervals.select(
        "*", F.col("r_lo").alias("start"), F.lit(4 * size).cast("bigint").alias("width"),
        F.lit(0).cast("bigint").alias("have"),
    )
    batches = []
    while True:
        last = F.least(F.col("start") + F.col("width") - 1, F.col("r_hi"))
        batch = _candidates(pending, ranked, F.col("start"), last).checkpoint()
        batches.append(batch)
        got = batch.groupBy("search_id").agg(F.count(F.lit(1)).alias("_got"))
        have = F.col("have") + F.coalesce(F.col("_got"), F.lit(0))
        pending = (
            pending.join(got, "search_id", "left")
            .where((have < size) & (F.col("start") + F.col("width") <= F.col("r_hi")))
            .select(*intervals.columns, (F.col("start") + F.col("width")).alias("start"),
                    (F.col("width") * 2).alias("width"), have.alias("have"))
            .checkpoint()
        )
        if pending.isEmpty():
            break
    found = batches[0]
    for b in batches[1:]:
        found = found.unionByName(b)
    return first_page(found.drop("vrank"), size)


def with_payments(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Attach each search's financing terms and the financed amount and payment."""
    terms = searches.select("search_id", "monthly_budget", "down_payment", "apr", "term_months")
    joined = rows.join(terms, "search_id")
    financed = financed_amount(F.col("listing_price"), F.col("down_payment"))
    return joined.withColumn("financed", financed).withColumn(
        "monthly_payment", loan_payment(F.col("financed"), F.col("apr"), F.col("term_months"))
    )


def loan_payment_quotes(page: DataFrame, searches: DataFrame) -> DataFrame:
    """Monthly payment for every first-page vehicle of searches with usable terms."""
    quoted = with_payments(page, searches)
    return quoted.where(F.col("monthly_payment").isNotNull()).select(
        "search_id", "vin", F.col("financed").cast("double"), F.col("monthly_payment").cast("double")
    )


def highest_price_within(budget: Column, down_payment: Column, apr: Column, term_months: Column) -> Column:
    """The highest whole price whose monthly payment fits the budget; NULL when none does.

    Payments never fall with the price, so the formula solved for the price is
    right to within rounding, and the whole prices round it settle the rest.
    """
    r, n = apr / F.lit(12.0), term_months.cast("double")
    borrowed = F.when(r == 0, budget * n).otherwise(budget * (F.lit(1.0) - F.pow(F.lit(1.0) + r, -n)) / r)
    near = F.floor(F.least(borrowed + F.coalesce(down_payment, F.lit(0.0)), F.lit(float(1 << 52))))
    fits = lambda price: loan_payment(financed_amount(price, down_payment), apr, term_months) <= budget
    return F.array_max(F.filter(F.transform(F.array(*map(F.lit, range(-3, 4))), lambda k: near + k), fits))


def _price_ranks(ranked: DataFrame, limits: DataFrame) -> DataFrame:
    """Per (search_id, part): how many vehicles of the search's key cost at most ``price``."""
    vehicles = ranked.select("gkey", F.col("listing_price").alias("price"), F.lit(0).alias("_kind"), F.col("vrank").alias("_vrank"),
                             F.lit(None).cast("bigint").alias("search_id"), F.lit(None).cast("string").alias("part"))
    asked = limits.select("gkey", "price", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_vrank"), "search_id", "part")
    order = [F.asc_nulls_last("price"), F.asc("_kind"), F.asc_nulls_last("_vrank"), F.asc_nulls_last("search_id"), F.asc_nulls_last("part")]
    placed = with_previous(vehicles.unionByName(asked), "gkey", order, [], fill=["_vrank"]).where("_kind = 1")
    return placed.select("search_id", "part", F.coalesce("last__vrank", F.lit(0)).alias("upto"))


def _rank_blocks(first: Column, last: Column) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... ranks that make up [first, last], as (level, number)."""
    def at(level: int) -> Column:
        size = F.lit(1 << level)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        block = lambda number: F.struct(F.lit(level).alias("level"), number.cast("bigint").alias("number"))
        return F.array(F.when((start < end) & (start % 2 == 1), block(start)), F.when((start < end) & (end % 2 == 1), block(end - 1)))

    return F.array_compact(F.flatten(F.array(*map(at, range(RANK_LEVELS)))))


def affordable_parts(keys: DataFrame, terms: DataFrame, ranked: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each search's rank interval in up to three parts: 'covered' by the down payment, within 'budget', 'beyond' it."""
    asked = keys.select("search_id", "gkey", "s_min_price").join(terms, "search_id")
    limit = highest_price_within(F.col("monthly_budget"), F.col("down_payment"), F.col("apr"), F.col("term_months"))
    down = F.when(F.col("monthly_budget") >= 0, F.floor(F.coalesce("down_payment", F.lit(0.0))).cast("bigint"))
    limits = asked.select("search_id", "gkey", F.explode(F.array(
        F.struct(F.lit("covered").alias("part"), F.when(limit.isNotNull(), down).alias("price")),
        F.struct(F.lit("budget").alias("part"), limit.cast("bigint").alias("price")),
        # any known price, which a lower bound alone asks for too
        F.struct(F.lit("priced").alias("part"), F.when(F.col("s_min_price").isNotNull(), F.lit((1 << 63) - 1)).alias("price")),
    )).alias("_l")).select("search_id", "gkey", "_l.*").where(F.col("price").isNotNull())
    ranks = _price_ranks(ranked, limits).groupBy("search_id").agg(
        F.max(F.when(F.col("part") == "covered", F.col("upto"))).alias("covered"),
        F.max(F.when(F.col("part") == "budget", F.col("upto"))).alias("within"),
        F.max(F.when(F.col("part") == "priced", F.col("upto"))).alias("priced"),
    )
    end = F.least("r_hi", "priced")
    within = F.least(end, F.coalesce("within", F.lit(0)))
    covered = F.least(within, F.coalesce("covered", F.lit(0)))
    part = lambda name, first, last: F.struct(F.lit(name).alias("part"), F.greatest("r_lo", first).alias("first"), last.alias("last"))
    parts = F.array(part("covered", F.lit(1), covered), part("budget", covered + 1, within), part("beyond", within + 1, end))
    return intervals.join(ranks, "search_id", "left").select("search_id", "gkey", "s_max_mileage", F.explode(parts).alias("_p")).select(
        "search_id", "gkey", "s_max_mileage", "_p.*").where("first <= last")


def count_within_mileage(parts: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per (search_id, part): vehicles of the part's ranks within the mileage limit, the smallest vin and the cheapest.

    Ranks form a tree of blocks. Every part is made up of a few blocks. In a
    block, vehicles are ordered by mileage with running totals, so the last one
    within the limit answers for the whole block. Only blocks that a search
    asks for are built: a vehicle is in at most one of each size.
    """
    asked = parts.select("search_id", "part", "gkey", "s_max_mileage", F.explode(_rank_blocks(F.col("first"), F.col("last"))).alias("_b"))
    asked = asked.select("search_id", "part", "gkey", "_b.level", _block_key(F.col("_b.level"), F.col("_b.number")).alias("block"), "s_max_mileage").checkpoint()
    levels = asked.groupBy("gkey").agg(F.collect_set("level").alias("_levels"))
    held = ranked.join(levels, "gkey").select("*", F.explode("_levels").alias("level"))
    held = held.withColumn("block", _block_key(F.col("level"), F.expr("shiftright(vrank, level)")))
    held = held.join(asked.select("block").distinct(), "block", "left_semi")

    # a search without a limit comes after vehicles of unknown mileage, one with a limit before them
    rows = held.select("block", F.col("mileage").isNull().cast("int").alias("_late"), "mileage", F.lit(0).alias("_kind"), "vin", "listing_price",
                       F.lit(None).cast("bigint").alias("search_id"), F.lit(None).cast("string").alias("part"))
    rows = rows.unionByName(asked.select("block", F.when(F.col("s_max_mileage").isNull(), 2).otherwise(0).alias("_late"), F.col("s_max_mileage").alias("mileage"),
                                         F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("vin"), F.lit(None).cast("bigint").alias("listing_price"), "search_id", "part"))
    order = [F.asc("_late"), F.asc_nulls_last("mileage"), F.asc("_kind"), F.asc_nulls_last("vin"), F.asc_nulls_last("search_id"), F.asc_nulls_last("part")]
    vehicle = F.col("_kind") == 0
    totals = {
        "vehicles": (F.sum, lambda a, b: a + b, F.when(vehicle, 1).otherwise(0).cast("bigint")),
        "first_vin": (F.min, F.least, F.col("vin")),
        "cheapest": (F.min, F.least, F.when(vehicle & F.col("listing_price").isNotNull(), F.struct("listing_price", "vin"))),
    }
    answers = running_totals(rows, "block", order, totals).where(~vehicle)
    return answers.groupBy("search_id", "part").agg(F.sum("vehicles").alias("vehicles"), F.min("first_vin").alias("first_vin"), F.min("cheapest").alias("cheapest"))


def _block_key(level: Column, number: Column) -> Column:
    return F.concat_ws(SEP, F.col("gkey"), level.cast("string"), number.cast("string"))


def affordable_inventory(searches: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per search: matches, how many fit the budget, and the cheapest to finance.

    A budget becomes a highest price, and matches are counted by price rank and
    mileage (``count_within_mileage``), so no search is paired with its vehicles.
    """
    ranked, intervals = _prepared(searches, inventory)
    terms = searches.select("search_id", "monthly_budget", "down_payment", "apr", "term_months")
    parts = affordable_parts(search_keys(searches), terms, ranked, intervals)
    found = count_within_mileage(parts, ranked)
    of = lambda part, column: F.max(F.when(F.col("part") == part, F.col(column)))
    per_search = found.where("vehicles > 0").groupBy("search_id").agg(
        F.sum("vehicles").alias("matches"),
        F.sum(F.when(F.col("part") != "beyond", F.col("vehicles"))).alias("fitting"),
        of("covered", "first_vin").alias("covered_vin"),
        of("budget", "cheapest").alias("cheapest"),
    )
    usable = F.col("monthly_budget").isNotNull() & loan_payment(F.lit(1.0), F.col("apr"), F.col("term_months")).isNotNull()
    payment = loan_payment(financed_amount(F.col("cheapest.listing_price"), F.col("down_payment")), F.col("apr"), F.col("term_months"))
    return terms.join(per_search, "search_id", "left").select(
        "search_id",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(usable, F.coalesce("fitting", F.lit(0))).cast("bigint").alias("affordable"),
        F.coalesce("covered_vin", "cheapest.vin").alias("best_vin"),
        F.when(F.col("covered_vin").isNotNull(), F.lit(0.0)).otherwise(payment).alias("best_payment"),
    )
