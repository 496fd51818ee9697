"""Decoding landed price-API responses.

A poll is one candle request followed by one market request for the same
asset; each response lands as a row `(poll_id, coin_id, requested_days,
fetched_at, status, body)`.  Landing is at least once, and copies of a row are
identical, so one row per `poll_id` is kept.  Rows are parsed before repeats are
removed, so error pages and other unusable bodies are never shuffled.

Bodies are parsed with `from_json` against fixed schemas.  A body that is not
valid JSON, is truncated, or has the wrong shape parses to NULL, which marks
the response unusable; nothing raises.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.functions.dates import utc_date_from_ms


RESPONSE = ("poll_id", "coin_id", "fetched_at", "status")
#: What follows the timestamp in a candle.
CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")
#: "NaN" and "Infinity" are text, not numbers.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def parsed(landed: DataFrame, body: T.DataType) -> DataFrame:
    """Landed rows with `parsed`, the body as one JSON value of type `body`, or NULL.

    The body is read as the only item of an array: the parser stops after a top-level
    value, but inside an array it rejects anything that follows.
    """
    items = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(body), JSON_OPTIONS)
    found = landed.select(*RESPONSE, items.alias("items"))
    return found.select(*RESPONSE, F.when((F.col("status") == 200) & (F.size("items") == 1), F.get("items", 0)).alias("parsed"))


def parsed_candles(ohlc: DataFrame) -> DataFrame:
    """Landed candle responses with `payload`, NULL unless usable; repeats are kept.

    Usable: status 200 and a JSON array whose items are arrays of numbers or nulls.
    """
    ok = F.forall("parsed", lambda item: item.isNotNull())
    return parsed(ohlc, schemas.CANDLE_BODY).select(*RESPONSE, F.when(ok, F.col("parsed")).alias("payload"))


def parsed_markets(market: DataFrame) -> DataFrame:
    """Landed market responses with `payload`, NULL unless both series are arrays of points; repeats are kept."""
    ok = F.lit(True)
    for series in ("parsed.total_volumes", "parsed.market_caps"):
        ok = ok & F.forall(series, lambda point: point.isNotNull())
    return parsed(market, schemas.MARKET_BODY).select(*RESPONSE, F.when(ok, F.col("parsed")).alias("payload"))


def response_states(responses: DataFrame) -> DataFrame:
    """One row per poll with its status and whether its response is `usable`."""
    return responses.select(*RESPONSE, F.col("payload").isNotNull().alias("usable")).dropDuplicates(["poll_id"])


def usable_responses(responses: DataFrame) -> DataFrame:
    """One row per poll whose response is usable, with its `payload`.

    The payload is tested after repeats are removed: a test before that would be
    pushed below the parser, and each body would be parsed once more for it.
    """
    return responses.where("status = 200").dropDuplicates(["poll_id"]).where("payload is not null")


def points_by_date(polls: DataFrame, keys: list[str]) -> DataFrame:
    """One row per poll and UTC date with lists of its `candles`, `volumes` and `caps`.

    Each entry holds `pos`, its place in the response, and `item`, its numbers.  Entries
    without a timestamp are dropped.
    """
    kinds = ("candles", "volumes", "caps")
    series = F.posexplode(F.array("candles", "market.total_volumes", "market.market_caps")).alias("kind", "series")
    entries = polls.select(*keys, series).select(*keys, "kind", F.posexplode("series").alias("pos", "item"))
    entry = F.struct(F.col("pos").cast("int").alias("pos"), "item")
    return (
        entries.where(F.get("item", 0).isNotNull())
        .groupBy(*keys, utc_date_from_ms(F.get("item", 0)).alias("price_date"))
        .agg(*(F.collect_list(F.when(F.col("kind") == number, entry)).alias(kind) for number, kind in enumerate(kinds)))
    )


def paired(volumes: str, caps: str) -> Column:
    """Volume points of a day, each with every market-cap point of the same millisecond."""

    def partners(volume: Column) -> Column:
        same = F.filter(caps, lambda cap: F.get(cap["item"], 0) == F.get(volume["item"], 0))
        return F.transform(
            same,
            lambda cap: F.struct(
                volume["pos"].alias("market_pos"),
                cap["pos"].alias("cap_pos"),
                F.get(volume["item"], 1).alias("volume"),
                F.get(cap["item"], 1).alias("market_cap"),
            ),
        )

    return F.flatten(F.transform(volumes, partners))


def explode_candles(parsed: DataFrame) -> DataFrame:
    """One row per candle of a usable payload, dated by its UTC epoch-ms timestamp.

    Candles without a timestamp are dropped; absent or null prices are NULL.
    """
    once = parsed.where("status = 200").dropDuplicates(["poll_id"])
    items = once.select("poll_id", "coin_id", "fetched_at", F.posexplode("payload").alias("pos", "item"))
    item = F.col("item")
    return items.where(F.get(item, 0).isNotNull()).select(
        "poll_id",
        "coin_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        utc_date_from_ms(F.get(item, 0)).alias("price_date"),
        *(F.get(item, place).alias(name) for place, name in enumerate(CANDLE_PRICES, 1)),
    )


def market_pairs(parsed: DataFrame) -> DataFrame:
    """Volume and market-cap points of one response paired on the exact millisecond.

    Each volume point pairs with every cap point of the same millisecond;
    points without a partner vanish (an inner equi-join on poll and time).
    """
    usable = parsed.where("status = 200").dropDuplicates(["poll_id"])
    vols = usable.select(
        "poll_id", "coin_id", F.posexplode("payload.total_volumes").alias("pos", "pt")
    ).select(
        "poll_id",
        "coin_id",
        F.col("pos").cast("int").alias("pos"),
        F.get("pt", 0).alias("ts"),
        F.get("pt", 1).alias("volume"),
    )
    caps = usable.select("poll_id", F.posexplode("payload.market_caps").alias("market_pos", "pt")).select(
        "poll_id",
        F.col("market_pos").cast("int").alias("market_pos"),
        F.get("pt", 0).alias("ts"),
        F.get("pt", 1).alias("market_cap"),
    )
    pairs = vols.where(F.col("ts").isNotNull()).join(caps.where(F.col("ts").isNotNull()), ["poll_id", "ts"])
    return pairs.select(
        "poll_id",
        "coin_id",
        "pos",
        "market_pos",
        utc_date_from_ms(F.col("ts")).alias("price_date"),
        "volume",
        "market_cap",
    )


def decode_ohlc_responses(ohlc: DataFrame) -> DataFrame:
    """One row per candle of each usable candle response."""
    return explode_candles(parsed_candles(ohlc)).drop("fetched_at")


def decode_market_responses(market: DataFrame) -> DataFrame:
    """One row per (volume point, cap point) pair of each usable market response."""
    return market_pairs(parsed_markets(market))
