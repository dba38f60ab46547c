"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, by grouping their elements on the names that
``page_outline`` gives them. Two entropies then tell the template from the content:

- presentation: a node whose children are arranged differently from page to page was not stamped
  out by a template;
- content: a node whose phrases are spread over many pages says nothing about any one of them.

A branch whose combined importance is low is removed from every page that has it. Entropy cannot
see reader comments or ever-changing adverts, and a host with one page has none to measure. So the
importance is weighted by what the markup declares, such as ``nav`` or ``class="comments"``.

The tree is a table with a row per node, built by partial aggregation, so no task ever holds a
host. Branches are judged once per distinct page layout, and the verdicts are joined to the pages.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.llm.batches import to_object_array, sanitize_text, with_batch_columns
from reelcare.llm.page_outline import outline
from reelcare.llm.page_pruning import kept_nodes
from reelcare.operators.joins import skew_join
from reelcare.workspace import materialize

_OUTLINE_SCHEMA = (
    "nodes array<struct<key long, parent int, style long, weight int, marks int>>,"
    " blocks array<struct<node int, text string>>"
)
_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_PHRASE_END = r"[.!?·•] "
# Entropies are scaled as if a node had this many pages more, so that a few pages prove little.
_UNCERTAINTY_WEIGHT = 2
# The most importance that a varied presentation alone gives a branch.
_PRESENTATION_WEIGHT = 0.5


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url`` and the main ``text`` of its whole ``html``.

    A branch goes if its importance is below ``threshold`` times that of the page's main branch.
    Character references are decoded, white space is collapsed, and blocks are joined by a space.

    Null or empty html gives the empty text. Pages whose url is null or has no host form one site.
    Every row gives one row, and a repeated row counts as a further page; as the limit is relative,
    a host of nothing but copies keeps its articles. Of equally prominent nodes the shallowest, and
    then the first, is the main one. One very long page must fit in a task, an empty table gives no
    rows, and other columns are ignored.
    """
    outlines = materialize(parse_outlines(pages))
    layouts = outlines.selectExpr("layout", "posexplode(nodes) AS (at, node)")
    layouts = layouts.select("layout", "at", "node.*").drop("style").distinct()
    node = "struct(at, parent, weight, marks, presentation, content, chars)"
    measured = (
        skew_join(layouts, build_site_style_tree(outlines), ["key"])
        .groupBy("layout")
        .agg(F.expr(f"sort_array(collect_list({node})) AS nodes"))
    )

    def judge(nodes: pa.ListArray) -> list:
        return [list(map(partial(kept_nodes, threshold=threshold), nodes.to_pylist()))]

    judged = with_batch_columns(
        measured, lambda: judge, "kept array<boolean>", F.col("nodes")
    )
    # Once stored, the verdicts have a known size, and the pages move only if it is too large.
    verdicts = materialize(judged.select("layout", "kept"))
    return skew_join(outlines.drop("nodes"), verdicts, ["layout"], "left").selectExpr(
        "page_id",
        "url",
        "array_join(filter(blocks, b -> kept[b.node]).text, ' ') AS text",
    )


def parse_outlines(pages: DataFrame) -> DataFrame:
    """Per page its ``nodes`` and ``blocks``, and a ``layout`` that pages with equal nodes share."""

    def parse(html: pa.StringArray, hosts: pa.StringArray) -> zip:
        return zip(*map(outline, to_object_array(hosts), to_object_array(html)))

    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    parsed = with_batch_columns(
        pages, lambda: parse, _OUTLINE_SCHEMA, sanitize_text("html"), host
    )
    layout = "xxhash64(nodes.key, nodes.marks) AS layout"
    return parsed.selectExpr("page_id", "url", "nodes", "blocks", layout)


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Per node ``key``: its ``pages``, mean ``chars``, and both importances, from 0 to 1.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the mean entropy
    with which its distinct phrases are spread over the pages. Digits tell phrases apart only in a
    block without letters, such as a table's cell. A phrase that repeats within a page counts once
    for that spread, and every time for ``chars``.
    """
    styles = outlines.selectExpr("inline(nodes)").groupBy("key", "style").count()
    styles = styles.groupBy("key").agg(
        F.expr("sum(count) AS pages"),
        F.expr("ln(sum(count)) - sum(count * ln(count)) / sum(count) AS style_entropy"),
    )
    wording = r"if(b.text RLIKE r'\pL', regexp_replace(b.text, '[0-9]+', '0'), b.text)"
    phrases = f"split({wording}, '{_PHRASE_END}')"
    phrase = "struct(nodes[b.node].key, hash(p) AS phrase, length(p) AS chars)"
    found = f"flatten(transform(blocks, b -> transform({phrases}, p -> {phrase})))"
    # Sorting puts a page's repeats side by side; array_distinct takes quadratic time on structs.
    marked = "transform(found, (p, at) -> struct(p AS p, NOT p <=> get(found, at - 1) AS is_first))"
    spread = (
        outlines.selectExpr(f"sort_array({found}) AS found")
        .selectExpr(f"inline({marked})")
        .groupBy("p.key", "p.phrase", "p.chars")
        .agg(F.expr("count(*) AS occurrences"), F.expr("count_if(is_first) AS pages"))
    )
    spread = spread.groupBy("key").agg(
        F.expr("sum(occurrences * chars) AS all_chars"),
        F.expr("try_divide(sum(chars * ln(pages)), sum(chars)) AS phrase_entropy"),
    )
    most_entropy = f"ln(pages + {_UNCERTAINTY_WEIGHT})"
    return styles.join(spread, "key", "left").selectExpr(
        "key",
        "pages",
        "coalesce(all_chars / pages, 0) AS chars",
        f"style_entropy / {most_entropy} AS presentation",
        f"greatest(1 - phrase_entropy / {most_entropy}, 0) AS content",
    )
