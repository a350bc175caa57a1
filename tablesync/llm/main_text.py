"""The main text of web pages, found by deducing the template that the pages of a site share.

Containers and repeated texts are tokens. Tokens that occur equally often on every page of a
host were put there by the same part of its template: they form an equivalence class. Classes
that are large, on many of the host's pages and always in the same order are valid; nested by
their containers they make up the template. What the template leaves open are slots, and the
slots of the article hold the main text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import batches, markup
from tablesync.llm.store import read, saved

CLASS_TOKENS = 3  # a valid class has at least this many tokens
CLASS_PERCENT = 50  # and is on this share of the host's pages
CLASS_PAGES = 3  # of which there must be this many for a text to be part of the template

_TOKEN = pa.struct([("token", pa.int64()), ("kind", pa.int8()), ("times", pa.int32()), ("place", pa.int32())])
_BLOCK = pa.struct([("path", pa.list_(pa.int64())), ("token", pa.int64()), ("article", pa.bool_()), ("links", pa.bool_()), ("text", pa.string())])
_READ = "tokens array<struct<token: bigint, kind: tinyint, times: int, place: int>>, blocks array<struct<path: array<bigint>, token: bigint, article: boolean, links: boolean, text: string>>"
SLOT, ARTICLE_SLOT, TEXT = 0, 1, 2


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles
    are left out, known by their elements, by the names in their classes and ids, and by the
    host's template. All text of an article stays, also where pages share it. A site without
    article elements gives the blocks in its template's other slots that are not mostly links.

    White space inside a block becomes one space and blocks are joined by a line feed. A null
    page and one without text give an empty text. Pages without a host have no template but
    their own. Repeated rows each count as a page; other columns are left out.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = saved(_read(pages).withColumn("host", F.nullif(host, F.lit(""))).withColumn("page", F.monotonically_increasing_id()), "pages")
    described = rows.join(templates(rows.select("host", "page", "tokens")), "host", "left")

    def inside(slots: str):
        return lambda block: F.coalesce(F.arrays_overlap(block["path"], F.col(slots)), F.lit(False))

    in_template = F.filter("blocks", lambda b: b["article"] & inside("article_slots")(b))
    in_article = F.filter("blocks", lambda b: b["article"])
    open_text = F.filter("blocks", lambda b: inside("slots")(b) & ~b["links"] & ~F.array_contains("texts", b["token"]))
    unlinked = F.filter("blocks", lambda b: ~b["links"])
    # The first choice that holds text counts; the later ones serve pages that differ from their site.
    chosen = F.lit(None)
    for choice in (unlinked, open_text, in_article, in_template):
        chosen = F.when(F.size(choice) > 0, choice).otherwise(chosen)
    text = F.coalesce(F.array_join(F.transform(chosen, lambda b: b["text"]), "\n"), F.lit(""))
    return described.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, article_slots, slots, texts)``: the tokens of each host's template.

    ``pages`` has ``host, page, tokens``. A class's occurrence vector over all pages of the host
    is held as one combined hash, so that tokens are compared without bringing the pages of a
    host together. A template's tokens are on half of the pages, so it is no longer than two
    average pages.
    """
    sizes = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    tokens = pages.where("host is not null").select("host", "page", F.inline("tokens"))
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("on_pages"), F.max("kind").alias("kind")
    )
    often = vectors.join(sizes, "host").where(
        (F.col("on_pages") * 100 >= F.col("host_pages") * CLASS_PERCENT) & ((F.col("kind") != TEXT) | (F.col("on_pages") >= CLASS_PAGES))
    )
    members = saved(often.select("host", "vector", "token", "kind"), "tokens")
    classes = members.groupBy("host", "vector").agg(F.count("*").alias("tokens")).where(F.col("tokens") >= CLASS_TOKENS)
    placed = tokens.select("host", "page", "token", "place").join(members.join(classes, ["host", "vector"], "left_semi"), ["host", "token"])
    order = F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("place", "token"))), lambda t: t["token"]))
    orders = placed.groupBy("host", "vector", "page").agg(order.alias("order"))
    valid = orders.groupBy("host", "vector").agg(F.min("order").alias("least"), F.max("order").alias("most")).where("least = most")

    def of_kind(kind: int):
        return F.collect_list(F.when(F.col("kind") == kind, F.col("token")))

    nested = members.join(valid, ["host", "vector"], "left_semi").groupBy("host")
    return nested.agg(of_kind(ARTICLE_SLOT).alias("article_slots"), of_kind(SLOT).alias("slots"), of_kind(TEXT).alias("texts"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return main_text(read(spark, sf_dir, "pages"))


def _read(pages: DataFrame) -> DataFrame:
    """``page_id, url`` with each page's tokens and those of its blocks that may be main text."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(parts, "html"):
            tokens, blocks = zip(*map(_tokens, batches.texts(batch, "html").to_pylist()))
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(tokens, pa.list_(_TOKEN)), pa.array(blocks, pa.list_(_BLOCK))]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "tokens", "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    columns = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(run, f"page_id {kind}, url string, {_READ}")


def _tokens(page: str) -> tuple[list[dict], list[dict]]:
    containers, found = markup.blocks(page)
    tokens, blocks = {}, []

    def seen(token: int, kind: int) -> int:
        known = tokens.setdefault(token, {"token": token, "kind": kind, "times": 0, "place": len(tokens)})
        known["times"] += 1
        return token

    for container in containers:
        seen(_hash("/".join(container.path)), ARTICLE_SLOT if container.in_article else SLOT)
    for block in found:
        inner = block.container
        if inner.aside:
            continue
        path = [_hash("/".join(inner.path[:depth])) for depth in range(1, len(inner.path) + 1)]
        token = _hash("/".join(inner.path) + "\n" + block.text)
        if not inner.in_article:
            seen(token, TEXT)
        links = 2 * block.linked > len(block.text)
        blocks.append({"path": path, "token": token, "article": inner.in_article, "links": links, "text": block.text})
    return list(tokens.values()), blocks


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8")), "big", signed=True)
