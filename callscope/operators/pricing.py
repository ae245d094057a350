"""Price resolution and cost estimation.

The price list is tiny and fixed per run, so it is folded into one ordered
array per provider and broadcast, after a row-count check.  Each log row then
picks its entry from its provider's array with higher-order functions: no
shuffle of the (large) log table, and the hot provider is no hotter than any
other.  A list over the bound is joined with a regular shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast the per-provider price arrays only when the list is at most this
# large; beyond it a shuffle join is used.
PRICE_BROADCAST_MAX_ROWS = 100_000
PRICE_BROADCAST_MAX_BYTES = 64 * 1024 * 1024

COST_TYPE = "decimal(10,8)"


def price_arrays(prices: DataFrame) -> DataFrame:
    """One row per provider: ``entries``, the provider's price rows ordered by ``ordinal``."""
    return (prices.groupBy(F.col("provider").alias("price_provider"))
                  .agg(F.array_sort(F.collect_list(F.struct(
                      "ordinal", "model", "input_per_1k", "output_per_1k"))).alias("entries")))


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (the file size for a plain scan), without running a job."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def _sized_broadcast(small: DataFrame, source: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` when ``source`` (what it was built from) is provably small.

    The planner's size estimate decides when it is known and within bounds;
    otherwise the rows are counted, up to ``max_rows + 1``.
    """
    size = estimated_bytes(source)
    if size is not None and size <= PRICE_BROADCAST_MAX_BYTES:
        return F.broadcast(small)
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def with_price_entry(df: DataFrame, prices: DataFrame,
                     provider: str = "provider", model: str = "model",
                     match: str = "first", keep_entries: bool = False) -> DataFrame:
    """Add ``price_match`` ('exact', 'prefix' or NULL) and ``price`` (the chosen entry).

    Candidates share the lower-cased provider (no trimming).  An exact,
    case-sensitive model match wins; otherwise the first entry in list order
    where either model name is a prefix of the other ('' prefixes every name).
    ``match='longest'`` picks the longest prefix instead of the first.  ``keep_entries`` leaves the
    provider's whole list in ``entries``.
    """
    arrays = _sized_broadcast(price_arrays(prices), prices, PRICE_BROADCAST_MAX_ROWS)
    joined = df.join(arrays, F.lower(F.col(provider)) == F.col("price_provider"), "left")
    m = F.col(model)
    exact = F.filter("entries", lambda e: e["model"] == m)
    prefix = F.filter("entries", lambda e: m.startswith(e["model"]) | e["model"].startswith(m))
    if match == "longest":
        prefix = F.reverse(F.array_sort(
            prefix, lambda a, b: F.when(F.length(a["model"]) != F.length(b["model"]),
                                        F.length(a["model"]) - F.length(b["model"]))
                                  .otherwise(b["ordinal"] - a["ordinal"])))
    exact_entry = F.get(exact, 0)
    prefix_entry = F.get(prefix, 0)
    return (joined
            .withColumn("price_match",
                        F.when(m.isNull(), F.lit(None))
                         .when(exact_entry.isNotNull(), F.lit("exact"))
                         .when(prefix_entry.isNotNull(), F.lit("prefix")))
            .withColumn("price", F.when(m.isNotNull(), F.coalesce(exact_entry, prefix_entry)))
            .drop("price_provider", *([] if keep_entries else ["entries"])))


def exact_cost(price: Column, prompt_tokens: Column, completion_tokens: Column) -> Column:
    """(in_rate × prompt + out_rate × completion) / 1000 in exact decimals, unrounded.

    NULL when there is no price entry or both counts are NULL; one NULL count is 0.
    """
    p = F.coalesce(prompt_tokens, F.lit(0)).cast("decimal(10,0)")
    c = F.coalesce(completion_tokens, F.lit(0)).cast("decimal(10,0)")
    raw = (price["input_per_1k"] * p + price["output_per_1k"] * c) * F.lit(0.001).cast("decimal(3,3)")
    return F.when(price.isNotNull() & (prompt_tokens.isNotNull() | completion_tokens.isNotNull()), raw)


def with_cost(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``estimated_cost_usd`` (decimal(10,8)) and ``cost_overflow``.

    The exact cost is rounded half away from zero to 8 places; a cost of 100
    or more (in magnitude) does not fit and gives NULL with ``cost_overflow``.
    """
    priced = with_price_entry(df, prices)
    rounded = F.round(exact_cost(F.col("price"), F.col("prompt_tokens"),
                                 F.col("completion_tokens")), 8)
    overflow = F.coalesce(F.abs(rounded) >= 100, F.lit(False))
    return (priced
            .withColumn("cost_overflow", overflow)
            .withColumn("estimated_cost_usd",
                        F.when(~overflow, rounded.cast("decimal(38,8)")).cast(COST_TYPE))
            .drop("price_match", "price"))


def resolve_prices(logs: DataFrame, prices: DataFrame) -> DataFrame:
    """The price entry for each distinct (provider, model) pair with both set."""
    pairs = (logs.select("provider", "model")
                 .where(F.col("provider").isNotNull() & F.col("model").isNotNull())
                 .distinct())
    return (with_price_entry(pairs, prices)
            .select("provider", "model",
                    F.col("price_match").alias("match"),
                    F.col("price.ordinal").alias("price_ordinal"),
                    F.col("price.model").alias("price_model"),
                    F.col("price.input_per_1k").alias("input_per_1k"),
                    F.col("price.output_per_1k").alias("output_per_1k")))


# Independent SQL (DuckDB): the price entry of each distinct (provider, model) pair.
RESOLVE_PRICES_SQL = """
WITH pairs AS (SELECT DISTINCT provider, model FROM call_logs WHERE provider IS NOT NULL AND model IS NOT NULL),
cands AS (
  SELECT a.provider, a.model, p.ordinal, p.model AS price_model, p.input_per_1k, p.output_per_1k,
         p.model = a.model AS exact
  FROM pairs a JOIN price_list p ON p.provider = lower(a.provider)
   AND (p.model = a.model OR starts_with(a.model, p.model) OR starts_with(p.model, a.model))
  QUALIFY row_number() OVER (PARTITION BY a.provider, a.model ORDER BY exact DESC, p.ordinal) = 1)
SELECT a.provider, a.model, CASE WHEN c.exact THEN 'exact' WHEN c.exact = false THEN 'prefix' END AS match,
       c.ordinal AS price_ordinal, c.price_model, c.input_per_1k, c.output_per_1k
FROM pairs a LEFT JOIN cands c USING (provider, model)
"""

# Independent SQL (DuckDB): cost of each call with provider and model, and whether it overflows.
ESTIMATE_COST_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS row_id, * FROM call_logs
                  WHERE provider IS NOT NULL AND model IS NOT NULL),
priced AS (
  SELECT n.row_id, p.input_per_1k, p.output_per_1k FROM numbered n JOIN price_list p
    ON p.provider = lower(n.provider)
   AND (p.model = n.model OR starts_with(n.model, p.model) OR starts_with(p.model, n.model))
  QUALIFY row_number() OVER (PARTITION BY n.row_id ORDER BY (p.model = n.model) DESC, p.ordinal) = 1),
costed AS (
  SELECT n.record_key, n.received_at,
    CASE WHEN p.row_id IS NOT NULL AND (n.prompt_tokens IS NOT NULL OR n.completion_tokens IS NOT NULL)
      THEN round((p.input_per_1k * CAST(coalesce(n.prompt_tokens, 0) AS DECIMAL(10,0))
                + p.output_per_1k * CAST(coalesce(n.completion_tokens, 0) AS DECIMAL(10,0)))
                * CAST(0.001 AS DECIMAL(3,3)), 8) END AS c
  FROM numbered n LEFT JOIN priced p USING (row_id))
SELECT record_key, received_at,
  CASE WHEN abs(c) < 100 THEN CAST(c AS DECIMAL(10,8)) END AS estimated_cost_usd,
  coalesce(abs(c) >= 100, false) AS overflow
FROM costed
"""
