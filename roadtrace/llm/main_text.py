"""The main text of web pages, without menus, adverts and other furniture.

A page is cut into lines of text, one per block element, and compared with its
neighbour by URL on the same host: both pages' lines are aligned by their
longest common subsequence, and what they share is furniture.  Menus and
adverts that differ from page to page are left out by their elements' name,
role or class, and so is all that stands outside a page's ``article``.

Lines of an article are furniture only if the other page has two or more of them
in a row outside its article, since articles quote each other, appear under
several URLs and share a sentence with an advert.  An article's headings stay, for
other pages link to it by them.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, ByteType, IntegerType, LongType, StringType, StructField, StructType

from roadtrace.session import ship_package

TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose start and end also end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = frozenset("script style textarea title".split())
NEVER_TEXT = frozenset("""aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg
template textarea title video""".split())
# Words in a class, id or role that mark furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie
cookies disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo related
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
# Not displayed as text, so no line of the page.
NEVER_SHOWN = frozenset("audio canvas head iframe noscript object script select style svg template textarea title video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Closed by the next element of the same name.
SELF_ENDING = frozenset("dd dt li option td th tr".split())

FURNISHED, OTHER, MAIN, ARTICLE, HEADING = range(-1, 4)
SHOWN, LEFT_OUT, UNSEEN = range(3)
URL_SAMPLE = 20


class Page:
    """The lines of one page and where they stood: in an article, its headings, the main part, elsewhere or in furniture."""

    def __init__(self, html: str):
        self.lines: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.furniture: list[str] = []
        # Open elements: name, part of the page, whether their text is left out or not even seen.
        self.stack: list[tuple[str, int, int]] = []
        self.open: Counter[str] = Counter()
        self.part, self.hidden = OTHER, SHOWN
        at = 0
        while tag := TAG.search(html, at):
            self._text(html[at:tag.start()])
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._close(name)
                continue
            self._start(name, tag[3])
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else len(html)
        self._text(html[at:])
        self._end_line()

    def _text(self, text: str) -> None:
        if text and self.hidden != UNSEEN:
            (self.furniture if self.hidden else self.parts).append(entities.unescape(text) if "&" in text else text)

    def _end_line(self) -> None:
        if self.parts:
            line = " ".join("".join(self.parts).split())
            if line:
                heading = self.part == ARTICLE and any(self.open[name] for name in HEADINGS)
                self.lines.append((HEADING if heading else self.part, line))
            self.parts = []
        if self.furniture:
            line = " ".join("".join(self.furniture).split())
            if line:
                self.lines.append((FURNISHED, line))
            self.furniture = []

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._end_line()
            if self.open["p"]:
                self._close("p")
            if name in SELF_ENDING and self.stack and self.stack[-1][0] == name:
                self._close(name)
            if name == "body" and self.open["head"]:
                self._close("head")
        elif name == "br":
            self._text(" ")
        if name in VOID:
            return
        words = set()
        for _, double, single, bare in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            words.update(re.split("[^a-z]+", (double or single or bare).lower()))
        part, hidden = self.part, self.hidden
        if name == "article" or "articlebody" in words:
            part, hidden = ARTICLE, max(hidden, UNSEEN if words & COMMENTS else SHOWN)
        elif name == "main" or name not in ("body", "html") and "main" in words and not words & FURNITURE:
            part = max(part, MAIN)
        elif name not in ("body", "html"):
            if name in NEVER_SHOWN or words & COMMENTS:
                hidden = UNSEEN
            elif name in NEVER_TEXT or words & FURNITURE or part != ARTICLE and (name == "header" or "header" in words):
                hidden = max(hidden, LEFT_OUT)
        if name in BLOCKS or hidden:
            self.stack.append((name, self.part, self.hidden))
            self.open[name] += 1
            self.part, self.hidden = part, hidden

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._end_line()
        while self.open[name]:
            closed, self.part, self.hidden = self.stack.pop()
            self.open[closed] -= 1
            if closed == name:
                return

    def candidates(self) -> tuple[bool, list[str]]:
        """Whether the page has an article, and the lines of the innermost part that has any."""
        best = innermost([part for part, _ in self.lines])
        return best == ARTICLE, [line for part, line in self.lines if part >= best]


def innermost(parts: Sequence[int]) -> int:
    """The innermost part of a page that has any lines; headings belong to their article."""
    return min(max(OTHER, max(parts, default=OTHER)), ARTICLE)


def furniture_lines(own: Sequence[int], parts: Sequence[int], other: Sequence[int], other_parts: Sequence[int]) -> set[int]:
    """The places in ``own`` of lines that the other page shows to be furniture.  Lines are given by hash, with their parts."""
    frame = {line for line, part in zip(own, parts) if part < ARTICLE}
    certain = innermost(other_parts) == ARTICLE
    shared = {i: j for i, j in shared_lines(own, other).items() if other_parts[j] < ARTICLE}
    inside = {i for i, j in shared.items() if parts[i] == ARTICLE and own[i] not in frame and (certain or other_parts[j] == FURNISHED)}
    in_a_row = {i for i in inside if any(i + k in inside and shared[i + k] == shared[i] + k for k in (-1, 1))}
    return {i for i in shared if parts[i] < ARTICLE} | in_a_row


def shared_lines(own: Sequence[int], other: Sequence[int]) -> dict[int, int]:
    """The places in ``own`` that belong to a longest common subsequence with ``other``, and their places there.

    One bit per line of ``own``; every so many lines of ``other`` the bits are
    kept, and those between are worked out again on the way back.
    """
    places: dict[int, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    full, every = (1 << len(own)) - 1, 256

    def forward(bits: int, lines: Sequence[int]) -> Iterator[int]:
        for line in lines:
            hit = bits & places.get(line, 0)
            bits = (bits + hit | bits - hit) & full
            yield bits

    kept, bits = [full], full
    for low in range(0, len(other), every):
        for bits in forward(bits, other[low:low + every]):
            pass
        kept.append(bits)
    found: dict[int, int] = {}
    column = len(own)
    for block in range((len(other) - 1) // every, -1, -1):
        rows = [kept[block], *forward(kept[block], other[block * every:(block + 1) * every])]
        row = len(rows) - 1
        while row and column:
            if rows[row] >> (column - 1) & 1:
                column -= 1
            elif not rows[row - 1] >> (column - 1) & 1:
                row -= 1
            else:
                row, column = row - 1, column - 1
                found[column] = block * every + row
    return found


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in small letters, and what follows it up to a question mark or number sign."""
    _, scheme, rest = (url or "").partition("://")
    place = re.match(r"([^/?#]*)([^?#]*)", rest if scheme else "")
    return place[1].lower(), place[2]


def _line_hash(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def _url_key(url: str | None, checksum: int) -> str:
    # Pages of one URL differ in the checksum, so that no URL has to stay in one range.
    return "\0".join([*host_and_path(url), f"{checksum:010d}"])


def _ranges(keys: list[str]) -> tuple[list[str], dict[str, list[int]]]:
    """Borders between ranges of pages, and sampled pages that other ranges get a copy of.

    A border between two sampled pages of one host splits the host, and each
    side gets the page nearest to the border on the other.  Other borders are moved to where a host begins.
    """
    borders: list[str] = []
    also: dict[str, list[int]] = {}
    for before, key in zip(keys[URL_SAMPLE - 1::URL_SAMPLE], keys[URL_SAMPLE::URL_SAMPLE]):
        host = key.partition("\0")[0]
        inside = before.partition("\0")[0] == host
        border = key if inside else host + "\0"
        if borders and border <= borders[-1]:
            continue
        borders.append(border)
        if inside:
            also.setdefault(key, []).append(len(borders) - 1)
            also.setdefault(before, []).append(len(borders))
    return borders, also


def next_unlike(hosts: Sequence[tuple], bodies: Sequence[int], useful: Sequence[bool]) -> list[int | None]:
    """For each page the next useful one of its host that has another text."""
    following: list[int | None] = [None] * len(hosts)
    for i in range(len(hosts) - 2, -1, -1):
        if hosts[i + 1] == hosts[i]:
            following[i] = i + 1 if useful[i + 1] and bodies[i + 1] != bodies[i] else following[i + 1]
            if following[i] is not None and bodies[following[i]] == bodies[i]:
                following[i] = following[following[i]]
    return following


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """All pages with their main text instead of their HTML; blocks are joined by line feeds.

    White space inside a block becomes one space, and character references
    are decoded.  A null page counts as empty, and a page without main text
    gets an empty text.  A null URL belongs to a host of its own.  A neighbour
    with the same text is a copy and proves nothing; the next unlike page is
    taken instead, or else the last one before.  Repeated rows stay; an input column named like
    the new one is replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = [f for f in pages.schema.fields if f.name not in (html, text)]
    names = [f"c{i}" for i in range(len(carried))]
    checksum = F.crc32(F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary"))
    source = pages.select(F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"), checksum.alias("checksum"),
                          *[F.col(f"`{f.name}`").alias(name) for f, name in zip(carried, names)])
    # Pages are dealt by URL; the borders come from a random sample of fixed size per range.
    chosen = source.select("url", "checksum").orderBy(F.xxhash64("url", "checksum")).limit(URL_SAMPLE * ranges).collect()
    keys = sorted({_url_key(row.url, row.checksum) for row in chosen})
    borders, also = _ranges(keys)

    own = [StructField("range_no", IntegerType()), StructField("key", StringType()), StructField("copy", BooleanType()),
           StructField("lines", ArrayType(StringType())), StructField("body", LongType()),
           StructField("hashes", ArrayType(LongType())), StructField("parts", ArrayType(ByteType()))]
    types = [pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int8())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, taken = [], []
            columns = (batch.column(name).to_pylist() for name in ("url", "checksum", "html"))
            for i, (address, number, page) in enumerate(zip(*columns)):
                parsed = Page(page or "")
                _, lines = parsed.candidates()
                key = _url_key(address, number)
                shown = _line_hash("\n".join(lines)), [_line_hash(line) for _, line in parsed.lines], [part for part, _ in parsed.lines]
                rows.append((bisect_right(borders, key), key, False, lines, *shown))
                taken.append(i)
                for other in also.get(key, ()):
                    rows.append((other, key, True, None, *shown))
                    taken.append(i)
            made = [pa.array(list(column), kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(types), types)]
            passed = [batch.column(name).take(pa.array(taken, pa.int64())) for name in names]
            yield pa.RecordBatch.from_arrays(made + passed, names=[f.name for f in own] + names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, {}
        for batch in batches:
            whole = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()
            if not whole:
                continue
            # The last pages wait for an unlike one, but never more than a batch of copies.
            bodies, last = whole[0].column("body"), len(whole[0]) - 1
            while last and bodies[last - 1] == bodies[last]:
                last -= 1
            last = last or len(whole[0]) - 1
            held = whole[0].slice(last)
            yield decided(whole[0], last, before)
        if held:
            yield decided(held, len(held), before)

    def decided(batch: pa.RecordBatch, count: int, before: dict[bool, tuple]) -> pa.RecordBatch:
        """The first ``count`` pages with their text.

        ``before`` holds the last page of these that the next one differs from,
        for pages with an article and for those without.
        """
        places, keys, copies, lines, bodies, hashes, parts = (batch.column(f.name).to_pylist() for f in own)
        hosts = [(place, key.partition("\0")[0]) for place, key in zip(places, keys)]
        # Any line outside an article tells a page with an article something, other pages need lines not known as furniture.
        proves = {True: [any(part < ARTICLE for part in page) for page in parts],
                  False: [any(OTHER <= part < ARTICLE for part in page) for page in parts]}
        following = {certain: next_unlike(hosts, bodies, useful) for certain, useful in proves.items()}
        kept, out = [], []
        for i in range(count):
            if not copies[i]:
                best = innermost(parts[i])
                certain = best == ARTICLE
                after, earlier = following[certain][i], before.get(certain)
                if after is not None:
                    gone = furniture_lines(hashes[i], parts[i], hashes[after], parts[after])
                elif earlier and earlier[0] == hosts[i] and earlier[1] != bodies[i]:
                    gone = furniture_lines(hashes[i], parts[i], *earlier[2:])
                else:
                    gone = set()
                text = (n for n, part in enumerate(parts[i]) if part >= best)
                kept.append(i)
                out.append("\n".join(line for n, line in zip(text, lines[i]) if n not in gone))
            if i + 1 < len(hosts) and bodies[i + 1] != bodies[i]:
                before.update({certain: (hosts[i], bodies[i], hashes[i], parts[i]) for certain, useful in proves.items() if useful[i]})
        passed = [batch.column(name).take(pa.array(kept, pa.int64())) for name in names]
        return pa.RecordBatch.from_arrays([*passed, pa.array(out, pa.string())], names=[*names, "text"])

    fields = [StructField(name, f.dataType) for f, name in zip(carried, names)]
    parsed = source.mapInArrow(parse, StructType(own + fields))
    dealt = parsed.repartition("range_no").sortWithinPartitions("range_no", "key", "copy")
    found = dealt.mapInArrow(compare, StructType([*fields, StructField("text", StringType())]))
    return found.select(*[F.col(name).alias(f.name) for f, name in zip(carried, names)], F.col("text").alias(text))
