"""Breweries that belong together: the same one under several ids, and the closest others.

Neither job compares all pairs. Names are compared only where two records of one postal code share a
rare pair of letters that any allowed spelling must keep; coordinates only within tiles of about
equally many places, and with the tiles that a closer place could be in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbrew.operators.graphs import components
from starbrew.operators.keys import dense_key
from starbrew.plans.layout import STAGING_COLUMNS, read_table
from starbrew.plans.staging import stage_records
from starbrew.plans.star import current_rows
from starbrew.session import materialize
from starbrew.sources.tables import TableStore

KEY, STAMP = "brewery_id", "ingested_at_utc"
REPLACED_TABLE = "replaced_ids"
EARTH_KM = 6371.0
#: A tile has this many sites at least, and less than twice as many.
TILE_SITES = 512


def name_core(name: Column) -> Column:
    """The name in lower case, reduced to its letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _similar_names(cores: DataFrame) -> DataFrame:
    """Pairs of ``(node, place, core)`` in one place whose cores differ by a fifth of the longer one at most.

    One edit changes two neighbouring letter pairs at most. So of a core's distinct letter pairs,
    sorted rarest first, one of the first 2 n + 1 is shared, where n is the number of edits allowed
    with the longest core that can match.
    """
    length = F.char_length("core")
    pairs = F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.substring("core", i, F.lit(2)))
    grams = cores.where(length > 1).select("node", "place", length.alias("length"), F.explode(F.array_distinct(pairs)).alias("gram"))
    counts = grams.groupBy("place", "gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Letter pairs without a partner are the rarest of all; they need no join, but take up places.
    ranked = grams.join(counts, ["place", "gram"], "left").groupBy("node", "place", "length").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "gram"))).alias("grams")
    )
    keys = ranked.select("node", "place", "length", F.explode(F.slice("grams", F.lit(1), 2 * F.floor(F.col("length") / 4).cast("int") + 1)).alias("g"))
    keys = keys.where("g.n > 1").select("node", "place", "length", F.col("g.gram").alias("gram"))
    left, right = (keys.select("place", "gram", F.col("node").alias(n), F.col("length").alias(f"{n}_length")) for n in "ab")
    near = F.abs(F.col("a_length") - F.col("b_length")) <= F.floor(F.greatest("a_length", "b_length") / 5)
    found = left.join(right, ["place", "gram"]).where(near & (F.col("a") < F.col("b"))).select("a", "b").distinct()
    for n in "ab":
        found = found.join(cores.select(F.col("node").alias(n), F.col("core").alias(f"{n}_core")), n)
    edits = F.floor(F.greatest(F.char_length("a_core"), F.char_length("b_core")) / 5)
    return found.where(F.levenshtein("a_core", "b_core") <= edits).select("a", "b")


def probable_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records that look like one brewery: member, smallest id of the group and its size.

    Records match if country and postal code are equal but for case and the names nearly are; chains
    of matches form a group. ``brewery_id`` must be unique.
    """
    known = records.where((F.col("country") != "") & (F.col("postal_code") != ""))
    known = known.select(KEY, F.struct(F.lower("country"), F.lower("postal_code")).alias("place"), name_core(F.col("name")).alias("core")).where("core <> ''")
    cores, _ = materialize(known.groupBy("place", "core").agg(F.min(KEY).alias("node")), "name-cores")
    same = known.join(cores, ["place", "core"]).select(F.col(KEY).alias("a"), F.col("node").alias("b"))
    groups = components(same.unionByName(_similar_names(cores)))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("records"))
    return groups.join(sizes, "root").select(F.col("node").alias(KEY), F.col("root").alias("group_id"), "records")


def merged_directory(own: DataFrame, partner: DataFrame) -> DataFrame:
    """One complete record for each brewery of two directories, with the other ids it had.

    The best record of a group is the directory's own before the partner's, then the latest, then the
    one with the smallest id. Gaps in it are filled from the next best records; coordinates are only
    taken as a pair. Ids are unique in each directory; where both have one, the own row counts.
    """
    own, partner = own.select(*STAGING_COLUMNS), partner.select(*STAGING_COLUMNS)
    records = own.withColumn("origin", F.lit(0)).unionByName(partner.join(own, KEY, "left_anti").withColumn("origin", F.lit(1)))
    grouped = records.join(probable_duplicates(records).select(KEY, "group_id"), KEY, "left").withColumn("group_id", F.coalesce("group_id", KEY))
    order = Window.partitionBy("group_id").orderBy("origin", F.desc(STAMP), KEY)
    ranked = grouped.withColumn("rank", F.row_number().over(order))

    def first(value: Column, usable: Column) -> Column:
        # Rows whose order is NULL do not count; a struct keeps a NULL value apart from no row.
        held = F.struct(value.alias("value"))
        return F.coalesce(F.min_by(held, F.when(usable, F.col("rank"))), F.min_by(held, F.col("rank")))["value"]

    site = F.struct("latitude", "longitude")
    filled = [c for c in STAGING_COLUMNS if c not in (KEY, "name", STAMP, "latitude", "longitude")]
    best = ranked.groupBy("group_id").agg(
        *[F.min_by(c, "rank").alias(c) for c in (KEY, "name", STAMP)],
        *[first(F.col(c), F.col(c) != "").alias(c) for c in filled],
        first(site, F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("site"),
        F.array_sort(F.collect_list(F.when(F.col("rank") > 1, F.col(KEY)))).alias("merged_ids"),
    )
    return best.select("*", "site.*").select(*STAGING_COLUMNS, "merged_ids")


def merge_partner(store: TableStore, partner: DataFrame, name: str = "brewery_registry") -> DataFrame:
    """Merge a partner's directory into the registry table ``name``; returns the merged records.

    The registry and the table of replaced ids are published together or not at all.
    """
    merged, _ = materialize(merged_directory(store.table(name), partner), "merged-directory")
    replaced = merged.select(F.explode("merged_ids").alias(KEY), F.col(KEY).alias("replaced_by"))
    store.publish({name: merged.drop("merged_ids"), REPLACED_TABLE: replaced})
    return merged


def _distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine), to the micrometre."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0)))), 9)


def _curve(axes: list[str]) -> Column:
    """Place on a curve through all cells of a fine grid (Z-order), along which neighbours stay close."""
    steps = [F.floor((F.col(a) + 1) * (1 << 19)).cast("long") for a in axes]
    bits = [F.shiftleft(F.shiftright(s, i).bitwiseAND(F.lit(1)), 3 * i + k) for k, s in enumerate(steps) for i in range(21)]
    return sum(bits[1:], bits[0])


def _points(sites: pa.Table) -> np.ndarray:
    return np.column_stack([sites[a].to_numpy() for a in "xyz"])


def _chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distances between all points of two lists; they order like those along the sphere."""
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))


def _reach(chords: np.ndarray, k: int) -> np.ndarray:
    """How far the k nearest others are at most, with room for rounding; a site is its own first."""
    if chords.shape[1] <= k:
        return np.full(len(chords), np.inf)
    return np.partition(chords, k, axis=1)[:, k] * (1 + 1e-9) + 1e-12


def near_pairs(sites: DataFrame, k: int) -> DataFrame:
    """Pairs of sites (``lat``, ``lon`` and ``latitude``, ``longitude``) with each one's ``k`` nearest, and few more.

    Tiles are equal stretches of a curve over the sphere. The k nearest within a site's own tile bound
    its search, so it asks only the tiles whose bounding box is within that reach. One box per tile
    passes through the driver.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = sites.select("latitude", "longitude").withColumns(axes).withColumn("curve", _curve(list(axes)))
    placed, size = dense_key(points, ["curve"], "place")
    tile = F.floor((F.col("place") - 1) * max(size.rows // TILE_SITES, 1) / max(size.rows, 1))
    tiles = placed.select(tile.alias("tile"), "latitude", "longitude", *axes)
    bounds = tiles.groupBy("tile").agg(*[f(a) for f in (F.min, F.max) for a in axes]).collect()
    boxes = np.array([tuple(b) for b in bounds], dtype=float).reshape(-1, 7)

    def ask(own: pa.Table) -> pa.Table:
        at = _points(own)
        reach = _reach(_chords(at, at), k)
        gaps = np.maximum(np.maximum(boxes[:, 1:4] - at.max(axis=0), at.min(axis=0) - boxes[:, 4:]), 0)
        asked = []
        for box in boxes[np.sqrt((gaps**2).sum(axis=1)) <= reach.max()]:
            gap = np.maximum(np.maximum(box[1:4] - at, at - box[4:]), 0)
            near = np.flatnonzero(np.sqrt((gap**2).sum(axis=1)) <= reach)
            part = own.take(near).append_column("reach", pa.array(reach[near]))
            asked.append(part.set_column(0, "tile", pa.array(np.full(len(near), int(box[0])))))
        return pa.concat_tables(asked)

    def answer(asking: pa.Table, own: pa.Table) -> pa.Table:
        at, here, found = _points(asking), _points(own), []
        for first in range(0, len(at), TILE_SITES):
            chords = _chords(at[first : first + TILE_SITES], here)
            reach = np.minimum(asking["reach"].to_numpy()[first : first + TILE_SITES], _reach(chords, k))
            a, b = np.nonzero(chords <= reach[:, None])
            sides = ((asking, a + first, ("lat", "lon")), (own, b, ("latitude", "longitude")))
            found.append(pa.table({n: t[c].take(pa.array(i)) for t, i, names in sides for n, c in zip(names, ("latitude", "longitude"))}))
        return pa.concat_tables(found)

    place = "latitude double, longitude double"
    asking = tiles.groupBy("tile").applyInArrow(ask, f"tile long, {place}, x double, y double, z double, reach double")
    pairs = asking.groupBy("tile").cogroup(tiles.groupBy("tile")).applyInArrow(answer, f"lat double, lon double, {place}")
    return pairs.where("lat <> latitude or lon <> longitude")


def _near_sites(sites: DataFrame, k: int) -> DataFrame:
    """For each site its ``k`` nearest entries ``(km, id)`` at other sites."""
    found = near_pairs(sites, k).join(sites, ["latitude", "longitude"])
    found = found.withColumn("km", _distance_km(*[F.col(c) for c in ("lat", "lon", "latitude", "longitude")]))
    found = found.select("lat", "lon", "km", F.explode("ids").alias("id"))
    order = Window.partitionBy("lat", "lon").orderBy("km", "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.groupBy(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).agg(F.collect_list(F.struct("km", "id")).alias("near"))


def nearest_breweries(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` closest others of every brewery with usable coordinates, on a sphere.

    Equal distances are ordered by id. A coordinate of 0.0 stands for an unreadable one. Breweries at
    one place are gathered first, by their k + 1 smallest ids, as no others can be anyone's neighbour.
    """
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    # A pole has all longitudes, and the 180th meridian two.
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    rows = current.where(usable).select(KEY, "latitude", longitude.alias("longitude"))
    place = ["latitude", "longitude"]
    first = Window.partitionBy(*place).orderBy(KEY)
    few = rows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1)
    sites, _ = materialize(few.groupBy(*place).agg(F.array_sort(F.collect_list(KEY)).alias("ids")), "sites")
    near = sites.join(_near_sites(sites, k), place, "left")
    here = F.transform(F.array_remove("ids", F.col(KEY)), lambda i: F.struct(F.lit(0.0).alias("km"), i.alias("id")))
    ranked = F.slice(F.array_sort(F.concat(here, F.coalesce("near", F.array().cast("array<struct<km:double,id:string>>")))), 1, k)
    out = rows.join(near, place).select(KEY, F.posexplode(ranked).alias("rank", "n"))
    return out.select(KEY, (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), F.col("n.km").alias("distance_km"))


def run_probable_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups over our registry and the partner's; where both have an id, our row counts."""
    own, partner = (read_table(spark, data_dir, t).select(KEY, "name", "country", "postal_code") for t in ("brewery_registry", "partner_registry"))
    return probable_duplicates(own.unionByName(partner.join(own, KEY, "left_anti")))


def run_nearest_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_breweries(current_rows(stage_records(read_table(spark, data_dir, "raw_breweries"))).rows)
