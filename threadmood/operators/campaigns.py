"""Groups of posts that spread one text, whole or lightly edited.

Posts are compared by their word trigrams.  Posts with the same trigrams are
one text.  Texts that agree in a band of min-hashes meet in a bucket, where
each is compared with one of them, the hub, rather than with all: a text
pasted a million times costs a million comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import with_text_arrays
from threadmood.operators.components import components
from threadmood.sources.tables import stored

#: Two texts with 0.7 of their trigrams in common miss each other in all bands once in 800 times.
BANDS, BAND_HASHES = 16, 3
DELETED = "[deleted]"


def _min_hash(seed: int) -> Column:
    return F.array_min(F.transform("grams", lambda g: F.xxhash64(g, F.lit(seed))))


def _alike(a: str, b: str, likeness: float) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common >= F.lit(likeness) * (F.size(a) + F.size(b) - common) - 1e-9


def alike_texts(texts: DataFrame, likeness: float = 0.7) -> DataFrame:
    """Links ``a, b`` between texts (unique ``node``, ``grams``) that share ``likeness`` of all their grams.

    Every link is checked on the grams themselves.  Texts unlike the hub of
    their bucket are split by one more min-hash and compared with a hub of
    their own, until no bucket holds two; boilerplate shared by many otherwise
    different texts therefore takes a few more rounds, not a comparison per pair.
    """
    n_hashes = BANDS * BAND_HASHES
    signed = stored(texts.select("node", "grams", F.array(*[_min_hash(i) for i in range(n_hashes)]).alias("hashes")), "campaign-texts")
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("hashes", b * BAND_HASHES + 1, BAND_HASHES)) for b in range(BANDS)])
    waiting = signed.select("node", F.posexplode(bands).alias("band", "bucket"))
    links, step = None, 0
    while True:
        hubs = waiting.groupBy("band", "bucket").agg(F.min_by("node", F.xxhash64("node", "band")).alias("hub"), F.count(F.lit(1)).alias("n"))
        pairs = waiting.join(hubs.where("n > 1"), ["band", "bucket"]).where("node != hub")
        hub_grams = signed.select(F.col("node").alias("hub"), F.col("grams").alias("hub_grams"))
        another = F.get("hashes", F.pmod((F.col("band") + 1) * BAND_HASHES + step, F.lit(n_hashes)))
        compared = stored(
            pairs.join(signed, "node").join(hub_grams, "hub").select(
                "node", "hub", "band", F.xxhash64("bucket", another).alias("bucket"), _alike("grams", "hub_grams", likeness).alias("alike")
            ),
            "campaign-links",
        )
        found = compared.where("alike").select(F.col("node").alias("a"), F.col("hub").alias("b"))
        links = found if links is None else links.union(found)
        waiting, step = compared.where("not alike").select("node", "band", "bucket"), step + 1
        if waiting.isEmpty():
            return links.distinct()


def copy_paste_campaigns(posts: DataFrame, likeness: float = 0.7, min_grams: int = 10) -> DataFrame:
    """``id, campaign_id, author, created_utc, n_posts, n_authors`` of posts that share a text with another.

    Takes ``id, author, body, created_utc``; repeated rows of an id count once.
    Posts with fewer than ``min_grams`` different trigrams are left out.  A
    campaign is a chain of alike posts, named by its smallest id; ``n_authors``
    does not count deleted authors.
    """
    once = posts.where("id is not null").select("id", "author", "created_utc", "body").dropDuplicates(["id"])
    grams = F.array_sort(F.array_distinct("trigram_terms"))
    read = with_text_arrays(once).select("id", "author", "created_utc", grams.alias("terms")).where(F.size("terms") >= min_grams)
    hashed = F.transform("terms", lambda t: F.xxhash64(t))
    read = stored(read.select("id", "author", "created_utc", F.sha2(F.array_join("terms", " "), 256).alias("text"), hashed.alias("grams")), "campaign-posts")
    texts = stored(read.groupBy("text").agg(F.min("id").alias("node"), F.first("grams").alias("grams")), "campaign-distinct")
    roots = components(alike_texts(texts.select("node", "grams"), likeness))
    named = texts.select("text", "node").join(roots, "node", "left").select("text", F.coalesce("root", "node").alias("campaign_id"))
    members = read.drop("grams").join(named, "text").drop("text")
    known = F.when(F.col("author") != DELETED, F.col("author"))
    sizes = members.groupBy("campaign_id", known.alias("known")).agg(F.count(F.lit(1)).alias("n")).groupBy("campaign_id").agg(
        F.sum("n").alias("n_posts"), F.count("known").alias("n_authors")
    )
    return members.join(sizes.where("n_posts > 1"), "campaign_id").select("id", "campaign_id", "author", "created_utc", "n_posts", "n_authors")
