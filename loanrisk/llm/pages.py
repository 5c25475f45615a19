"""Main text of web pages by wrappers induced from pages of the same host.

A page is a tree of sections, each with the text that stands directly in it. Pages of one host are
aligned by simple tree matching: sections match in order if their elements are alike and their
parents match, and of all such alignments the largest counts. A section whose text is the same on
most pages of the host belongs to its template; a section that varies is a slot for content, and
keeps all its text, so articles that share some paragraphs lose none of them.

Text inside an article or main element is content however often it repeats. Elements that say
themselves that they are menus, adverts, comments and the like are left out too, which also
serves hosts with too few pages to show a template.
"""

from __future__ import annotations

import html as markup
import re
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.sources.staging import Workspace, staged
from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A section belongs to the template when its text is the same on this share of a host's pages, and on so many at least.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3
#: Pages of a host that all others are aligned with at first. Sections that these do not decide are aligned with more pages.
REFERENCES = 8
#: Tasks that the pages of one host can be spread over when they meet its template.
HOST_PARTS = 64
#: Blocks outside articles that are links for the most part are navigation.
LINK_SHARE = 0.6

#: Elements that hold no text of their own, and elements whose content is no running text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = "script|style|noscript|template|svg|textarea|iframe|select|object|canvas|title"
#: Elements that are never part of the main text.
APART = set("nav footer aside form button menu dialog head fieldset".split())
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var".split()
)
#: Elements that hold a section's text and are no sections themselves.
FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot caption tr td th pre blockquote figure figcaption address center".split())
#: Words in an element's class, id or role that set it apart from the main text.
ASIDE_WORDS = set(
    "ad ads adbox adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist"
    " consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar navigation newsletter"
    " notice notification overlay pagination pager popup promo promotion related reply replies respond search share sharing"
    " sidebar skip social sponsor sponsored subscribe toolbar tooltip widget".split()
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{UNREAD})\b[^<>]*/>|<({UNREAD})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def described(attributes: str) -> tuple[str, bool, bool]:
    """The element's own names, whether a word in them sets it apart, and whether a whole name does."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes))
    return names, any(w.lower() in ASIDE_WORDS for w in WORD.findall(names)), any(n in ASIDE_WORDS for n in names.lower().split())


def read_page(page: str) -> tuple[list[tuple[int, int]], list[tuple[int, str]]]:
    """The page's sections (parent, place) in page order, and its blocks of readable text (section, text).

    A place is a hash of the elements that lead to a section. Blocks inside an article have section -1.
    """
    sections = [(-1, 1)]
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, section, apart, in the article
    found: list[tuple[int, str]] = []
    text: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if text:
            _, section, apart, article = stack[-1]
            block = " ".join(markup.unescape("".join(text)).split())
            if block and not apart and (article or linked <= LINK_SHARE * len(block)):
                found.append((-1 if article else section, block))
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if links:
            linked += len(piece)

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if tag not in INLINE or stack[depth][2] != stack[depth - 1][2]:
                    end_block()
                del stack[depth:]
            continue
        names, apart, wholly_apart = described(token[4])
        if stack[-1][3]:  # in an article only whole sections are set apart
            apart = wholly_apart and tag not in FLOW and tag not in INLINE
        if tag in INLINE and not apart:
            continue
        end_block()
        while tag not in INLINE and stack[-1][0] == "p" or tag in ("li", "tr", "td", "dt", "dd") and stack[-1][0] == tag:
            stack.pop()
        _, section, within, article = stack[-1]
        main = tag in ("article", "main", "html", "body")
        apart = within or tag in APART or apart and not main or tag == "header" and not article
        article = article or tag in ("article", "main")
        if not (apart or article or tag in FLOW):
            sections.append((section, xxhash.xxh3_64_intdigest(f"{tag} {names}".encode(), sections[section][1]) >> 1))
            section = len(sections) - 1
        stack.append((tag, section, apart, article))
    if at < len(page):
        add(page[at:])
    end_block()
    return sections, found


def outlined(page: str | None) -> tuple[list[int], list[int], list[str]]:
    """The page's outline, its blocks' keys and its blocks.

    The outline has three numbers for each section: parent, place and key. A key stands for the
    place and the whole text of a section; it is 0 without text, and for blocks inside an article.
    """
    sections, blocks = read_page(page or "")
    own: dict[int, list[str]] = {}
    for section, block in blocks:
        if section >= 0:
            own.setdefault(section, []).append(block)
    keys = {i: (xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace"), sections[i][1]) >> 1) | 1 for i, texts in own.items()}
    outline = [x for i, (parent, place) in enumerate(sections) for x in (parent, place, keys.get(i, 0))]
    return outline, [keys[s] if s >= 0 else 0 for s, _ in blocks], [block for _, block in blocks]


def best_children(
    one: Sequence[int], two: Sequence[int], weights: dict[tuple[int, int], int], plain: dict[int, int] | None = None
) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest matching of two lists of sections that keeps their order.

    A pair without a weight of its own weighs what its kinds without texts (`plain`) do.
    """
    if not one or not two:
        return 0, []
    plain = plain or {}
    bare = {p: np.array([weights.get((p, plain.get(b, b)), 0) for b in two], np.int32) for p in {plain.get(a, a) for a in one}}
    own: dict[int, list[tuple[int, int]]] = {}
    for (a, b), weight in weights.items():
        own.setdefault(a, []).append((b, weight))
    at: dict[int, list[int]] = {}
    for j, b in enumerate(two):
        at.setdefault(b, []).append(j)
    best = np.zeros((len(one) + 1, len(two) + 1), np.int32)
    for i, a in enumerate(one):
        row = bare[plain.get(a, a)].copy()
        for b, weight in own.get(a, ()):
            row[at.get(b, [])] = weight
        np.maximum(best[i, 1:], best[i, :-1] + row, out=best[i + 1, 1:])
        np.maximum.accumulate(best[i + 1], out=best[i + 1])
    i, j, pairs = len(one), len(two), []
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((one[i], two[j]))
    return int(best[-1, -1]), pairs


def kinds_by_depth(outline: list[int], shared: set[int], kinds: dict[tuple, int], plain: dict[int, int]) -> list[set[int]]:
    """Number the kinds of sections in an outline, and list them by depth, the root first.

    Sections are of one kind if their places, their shared texts and their children's kinds are the
    same, so all entries of a long list with texts of their own are one kind. `plain` has each kind without texts.
    """
    parents, places, keys = outline[::3], outline[1::3], outline[2::3]
    depths, below = [0], [[] for _ in parents]
    for i, parent in enumerate(parents[1:], 1):
        depths.append(depths[parent] + 1)
        below[parent].append(i)
    levels: list[set[int]] = [set() for _ in range(max(depths) + 1)]
    found = [0] * len(parents)
    for i in reversed(range(len(parents))):  # sections come after their parents
        children = tuple([found[c] for c in below[i]])
        bare = kinds.setdefault((places[i], 0, tuple([plain[c] for c in children])), len(kinds))
        found[i] = kinds.setdefault((places[i], keys[i] if keys[i] in shared else 0, children), len(kinds))
        plain[bare] = plain[found[i]] = bare
        levels[depths[i]].update((bare, found[i]))
    return levels


def constant_sections(page: list[int], other: list[int]) -> set[int]:
    """Keys of the sections that simple tree matching aligns in two outlines and that have the same text."""
    return matching(page, other)[1]


def matching(page: list[int], other: list[int]) -> tuple[int, set[int]]:
    """Weight of the largest alignment of two outlines, and the keys of the sections in it that have the same text.

    A matched pair weighs one, and one more for equal text, which decides between neighbours that are alike.
    Only pairs of kinds are weighed, and with their texts only those that have one in common.
    Outlines without a common text are not aligned.
    """
    shared = set(page[2::3]).intersection(other[2::3]) - {0}
    if not shared:
        return 0, set()
    kinds: dict[tuple, int] = {}
    plain: dict[int, int] = {}
    levels, other_levels = kinds_by_depth(page, shared, kinds, plain), kinds_by_depth(other, shared, kinds, plain)
    sections = list(kinds)
    weights: dict[tuple[int, int], int] = {}
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    partners: dict[int, set[int]] = {}  # kinds of the level below that have a text in common
    for level, other_level in reversed(list(zip(levels, other_levels))):
        alike: dict[tuple[int, int], list[int]] = {}
        holders: dict[int, set[int]] = {}
        for b in other_level:
            place, key, children = sections[b]
            if key or plain[b] == b:
                alike.setdefault((place, key), []).append(b)
            for child in children:
                holders.setdefault(child, set()).add(b)
        met: dict[int, set[int]] = {}
        for a in level:
            place, key, children = sections[a]
            texts = {b for c in set(children) for d in partners.get(c, ()) for b in holders.get(d, ())}
            if key:
                texts.update(alike.get((place, key), ()))
            if texts:
                met[a] = texts
            for b in texts or (alike.get((place, 0), ()) if plain[a] == a else ()):
                weights[a, b], chosen[a, b] = weighed(sections[a], sections[b], weights, plain, partners)
        partners = met
    constant, matched = set(), {(a, b) for a in levels[0] for b in partners.get(a, ())}
    total, seen = sum(weights[pair] for pair in matched), set(matched)
    while matched:
        a, b = matched.pop()
        if sections[a][1] == sections[b][1] != 0:
            constant.add(sections[a][1])
        further = {pair for pair in chosen[a, b] if pair in chosen} - seen
        seen |= further
        matched |= further
    return total, constant


def weighed(
    one: tuple, two: tuple, weights: dict[tuple[int, int], int], plain: dict[int, int], partners: dict[int, set[int]]
) -> tuple[int, list[tuple[int, int]]]:
    """Weight of two matched kinds with all below them, and the pairs of their children.

    Nothing outweighs a match of equal kinds, so equal children at both ends are matched at once.
    """
    (_, key, first), (_, other_key, second) = one, two
    most = min(len(first), len(second))
    start = next((i for i in range(most) if first[i] != second[i]), most)
    end = next((i for i in range(most - start) if first[-1 - i] != second[-1 - i]), most - start)
    equal = [*first[:start], *first[len(first) - end :]]
    first, second = first[start : len(first) - end], second[start : len(second) - end]
    between = {(a, b) for a in {plain[c] for c in first} for b in {plain[c] for c in second}}
    between |= {(a, b) for a in set(first) for b in partners.get(a, ())}
    more, pairs = best_children(first, second, {pair: weights[pair] for pair in between if pair in weights}, plain)
    return 1 + (key == other_key != 0) + more + sum([weights[c, c] for c in equal]), [*pairs, *[(c, c) for c in set(equal)]]


def template_of_hosts(pages: DataFrame) -> DataFrame:
    """For each `_host` with a template, the keys of its sections (`_template`), by all pages of the host.

    Every page is aligned with a few reference pages. A section that stands on enough pages for the
    template, but was not found constant on enough of them, is aligned with further pages
    that have it, until enough are found or all pages that have it were compared with each other.
    Copies of a page count once.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [outlined(page) for page in batch["_html"]]
            contents = [xxhash.xxh3_64_intdigest("\n\n".join(blocks).encode("utf-8", "replace")) >> 1 for _, _, blocks in found]
            yield pd.DataFrame({"_host": batch["_host"], "content": contents, "outline": [o for o, _, _ in found]})

    @F.pandas_udf("array<long>")
    def constant(outlines: pd.Series, references: pd.Series) -> pd.Series:
        found = [set().union(*[constant_sections(o.tolist(), r.tolist()) for r in rs]) for o, rs in zip(outlines, references)]
        return pd.Series([sorted(keys) for keys in found], dtype=object)

    with Workspace(pages.sparkSession) as work:
        distinct = pages.select("_host", "_html").mapInPandas(read, "_host string, content long, outline array<long>")
        distinct = work.keep(distinct.dropDuplicates(["_host", "content"]), "page-outlines")
        references = distinct.groupBy("_host", F.col("content") % REFERENCES).agg(F.min_by("outline", "content").alias("reference"), F.count(F.lit(1)).alias("n"))
        references = references.groupBy("_host").agg(F.collect_list("reference").alias("references"), F.sum("n").alias("pages"))
        references = references.where(F.col("pages") >= TEMPLATE_PAGES)
        aligned = distinct.withColumn("part", part_of_host()).join(references.select("_host", "references", every_part()), ["_host", "part"])
        # Each section of a page once as held, and once more if it is constant.
        held = F.transform(own_keys(), lambda key: F.struct(key.alias("key"), F.lit(0).alias("constant")))
        same = F.transform(constant("outline", "references"), lambda key: F.struct(key.alias("key"), F.lit(1).alias("constant")))
        counts = aligned.select("_host", F.inline(F.concat(held, same))).groupBy("_host", "key")
        counts = counts.agg(F.sum("constant").alias("n"), F.sum(1 - F.col("constant")).alias("held")).where(F.col("held") >= TEMPLATE_PAGES)
        counts = counts.join(references.select("_host", F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("pages")).alias("enough")), "_host")
        counts = work.keep(counts.where("held >= enough"), "common-sections")
        common, undecided, partners = counts.where("n >= enough"), counts.where("n < enough"), REFERENCES
        while not undecided.isEmpty():
            counts = work.keep(aligned_with_holders(distinct, undecided, partners), "common-sections")
            common = common.unionByName(counts.where("n >= enough"))
            undecided = counts.where((F.col("n") < F.col("enough")) & (F.col("held") > partners))
            partners *= 2
        return staged(common.groupBy("_host").agg(F.collect_list("key").alias("_template")), "templates")


def own_keys() -> Column:
    """Keys of the sections with text in an `outline`, each once."""
    return F.array_distinct(F.filter("outline", lambda x, i: (i % 3 == 2) & (x != 0)))


def part_of_host() -> Column:
    """The task among those of its host that a page falls to."""
    return (F.shiftright("content", 8) % HOST_PARTS).cast("int")


def every_part() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")


def aligned_with_holders(distinct: DataFrame, sections: DataFrame, partners: int) -> DataFrame:
    """The `sections` of hosts with `n`, on how many pages each is constant when all pages that have it are aligned
    with about `partners` others that have it, or with all others if no more have it."""

    @F.pandas_udf("boolean")
    def constant(keys: pd.Series, outlines: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([key in constant_sections(o.tolist(), r.tolist()) for key, o, r in zip(keys, outlines, others)], dtype=bool)

    holders = distinct.select("*", F.explode(own_keys()).alias("key")).join(sections.select("_host", "key", "held"), ["_host", "key"])
    chosen = holders.where(F.pmod(F.xxhash64("content", "key"), F.col("held")) < partners)
    chosen = chosen.select("_host", "key", F.col("content").alias("other"), F.col("outline").alias("reference"), every_part())
    pairs = holders.withColumn("part", part_of_host()).join(chosen, ["_host", "key", "part"]).where("content != other")
    same = pairs.where(constant("key", "outline", "reference")).select("_host", "key", "content").distinct()
    found = same.groupBy("_host", "key").agg(F.count(F.lit(1)).alias("n"))
    return sections.drop("n").join(found, ["_host", "key"], "left").select(*[F.coalesce("n", F.lit(0)).alias("n") if c == "n" else c for c in sections.columns])


def extract_main_text(df: DataFrame) -> DataFrame:
    """Replace `html` by `text`, the main text of each page; other columns stay.

    `df` has `url` and `html`. Blocks stand in page order with an empty line between them;
    white space within a block is one space and character references are decoded. NULL and
    empty pages have an empty text, pages without a URL count as one host. Pages are read
    twice, for the templates and for their text, so that only readable text is exchanged.
    """
    kept = [f for f in df.schema.fields if f.name not in ("html", "text")]
    columns = [f.name for f in kept]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [outlined(page) for page in batch["_html"]]
            keys, blocks = [keys for _, keys, _ in found], [blocks for _, _, blocks in found]
            yield batch[[*columns, "_host"]].assign(_part=np.arange(len(batch)) % HOST_PARTS, _keys=keys, _blocks=blocks)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    rows = df.select(*columns, F.col("html").alias("_html"), host.alias("_host"))
    parsed = [("_host", T.StringType()), ("_part", T.LongType()), ("_keys", T.ArrayType(T.LongType())), ("_blocks", T.ArrayType(T.StringType()))]
    blocks = rows.mapInPandas(read, T.StructType([*kept, *[T.StructField(*f) for f in parsed]]))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))
    joined = blocks.join(template_of_hosts(rows).withColumn("_part", parts), ["_host", "_part"], "left")
    own = F.filter("_blocks", lambda _, i: ~F.array_contains("_template", F.get("_keys", i)))
    text = F.array_join(F.when(F.col("_template").isNull(), F.col("_blocks")).otherwise(own), "\n\n")
    return joined.select(*columns, text.alias("text"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
