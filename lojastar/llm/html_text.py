"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides each
block from where it stands, its length, its share of stop words and its share
of link text; in languages without a list of stop words length and links alone
decide. Short blocks that these leave open inherit the label of the nearest
decided neighbours in the second pass. Inside an article everything
that is not a menu, form, notice and the like belongs to the text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import map_columns

#: Elements whose content is never text of the page.
UNSEEN = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video "
    "select option button textarea datalist dialog".split()
)
#: What a head may hold. Anything else ends it, as its end tag may be missing.
METADATA = frozenset("base link meta title noscript script style template".split())
#: Elements that frame a page or serve the visitor.
FRAME = frozenset("nav footer aside menu search".split())
HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | ARTICLE | FRAME | frozenset(
    "form html body header p div section ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "pre blockquote figure figcaption address hr fieldset details summary hgroup center".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Opening one of these ends an open element of the same kind: their end tags may be missing.
SELF_ENDING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Whole names in a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner "
    "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toc sidebar "
    "footer masthead topbar toolbar cookie cookies consent gdpr notice notices notification "
    "alert popup modal overlay newsletter subscribe signup login search comment comments reply "
    "replies respond disqus discussion social share sharing related recommended widget "
    "complementary contentinfo skip "
    "ad-slot ad-container ad-banner cookie-banner cookie-notice cookie-consent site-header site-footer "
    "page-footer main-nav site-nav nav-links nav-menu main-navigation site-navigation post-navigation "
    "main-menu skip-link search-form login-form newsletter-signup comments-area comment-list "
    "comment-respond comment-form share-buttons social-links social-share related-posts "
    "related-articles widget-area".split()
)
#: Those of them that hold articles of their own beside the page's.
BESIDE = frozenset(
    "comment comments comments-area comment-list reply replies discussion related related-posts "
    "related-articles recommended sidebar widget-area complementary sponsored promo".split()
)
STOP_WORDS = frozenset(
    # English
    "the of and to a in that is was he for it with as his on be at by i this had not are but "
    "from or have an they which one you were her all she there would their we him been has when "
    "who will more no if out so what up said its about than into them can only other "
    # French
    "le la les de des du un une et est que qui dans pour pas sur avec par au aux ce cette il elle "
    "ne se son sa ses en sont mais ou plus nous vous "
    # German
    "der die das und ist von mit den dem des ein eine zu nicht sich auf für als auch es er sie "
    "wir ihr im am bei nach aus wie oder aber wird "
    # Spanish
    "el los las y en que del por con para una su al lo como pero sus le ya este sí porque esta "
    "entre cuando muy sin sobre".split()
)
TOKENS = re.compile(r"[^\W_]+")
#: Characters that say as much as about three letters: Chinese, Japanese and Korean.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
SENTENCE_END = re.compile(r"[.!?…。！？।॥۔؟։።][\"'»”’」』)]*$")

CONTENT, FURNITURE_BLOCK, OPEN = "content", "furniture", "open"


@dataclass
class Rules:
    """Thresholds of the first pass."""

    link_share: float = 0.5  # more of a block's characters in links: furniture
    stop_share: float = 0.25  # at least so many stop words among the words: content
    long_words: int = 25  # a block of so many words is not short
    long_stop_share: float = 0.08  # a long block needs only so many stop words
    listed_share: float = 0.2  # fewer stop words in a page's running text: its language has no list
    long_chars: int = 100  # without a list, a block of so many letters is content
    sentence_chars: int = 40  # and so is a whole sentence of so many
    story_factor: int = 3  # text outside articles, so many times as long as the longest, is no by-work


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    framed: bool  # inside page furniture
    article: int  # number of the article it stands in, 0 for none
    named: int  # number of the innermost element around it with a furniture name, 0 for none
    heading: bool


class Blocks(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int, int]] = []  # tag, unseen, framed, article, named
        # Elements with a furniture name: the next one around each, and whether it or one around it is BESIDE.
        self.named: list[tuple[int, bool]] = [(0, False)]
        self.forms: set[int] = set()  # forms are among them
        self.cleared = {0}  # those of them that enclose an article, with all around them
        self.told = False  # an article has had text
        self.counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.articles = 0

    def state(self) -> tuple[bool, bool, int, int]:
        return self.open[-1][1:] if self.open else (False, False, 0, 0)

    def flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                _, framed, article, named = self.state()
                heading = any(map(self.counts.get, HEADINGS))
                self.blocks.append(Block(text, self.linked, framed, article, named, heading))
                self.told = self.told or bool(article and not framed and named in self.cleared)
            self.parts, self.linked = [], 0

    def close_to(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element among tags, unless one of within comes first."""
        if not any(self.counts.get(tag) for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in tags:
                for ended, *_ in self.open[depth:]:
                    self.counts[ended] -= 1
                del self.open[depth:]
                return
            if tag in within:
                return

    def end_head(self, tag: str | None) -> None:
        """End an open head, with all that is open in it, if this tag or text cannot stand there."""
        if tag == "body" or self.open[-1][0] == "head":
            self.close_to({"head"}, frozenset())
        elif tag in BLOCKS and not (self.counts.get("template") or self.counts.get("noscript")):
            self.close_to({"head"}, frozenset())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts.get("head") and tag not in METADATA:
            self.end_head(tag)
        if tag in BLOCKS:
            self.flush()
            self.close_to({"p"}, BLOCKS - {"p"})
            if tag in SELF_ENDING:
                self.close_to(SELF_ENDING[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        unseen, framed, article, named = self.state()
        framed = framed or tag in FRAME or (tag == "header" and not article)
        if tag in ARTICLE and not self.counts.get("article"):
            # What encloses an article is no furniture, whatever its name, unless it
            # holds comments or other stories after the page's own.
            around = named
            while around not in self.cleared and not framed and not (self.told and self.named[named][1]):
                self.cleared.add(around)
                around = self.named[around][0]
        elif tag == "form":
            self.named.append((named, self.named[named][1]))
            named = len(self.named) - 1
            self.forms.add(named)
        elif tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
            if not FURNITURE.isdisjoint(names):
                self.named.append((named, self.named[named][1] or not BESIDE.isdisjoint(names)))
                named = len(self.named) - 1
        if tag in ARTICLE and not framed and not article and named in self.cleared:
            self.articles += 1
            article = self.articles
        unseen = unseen or tag in UNSEEN or (tag not in ("html", "body") and hidden(attrs))
        self.open.append((tag, unseen, framed, article, named))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.close_to({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if self.counts.get("head") and data.strip():
            self.end_head(None)
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.counts.get("a"):
            self.linked += len(data.strip())


    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Marked sections are comments up to the next >, whatever their name."""
        return self.parse_bogus_comment(i, report)

    def clear_page_forms(self) -> None:
        """A form around most of the text is the page's own, not one for the visitor."""
        if not self.forms:
            return
        sizes = Counter()
        for block in self.blocks:
            around = block.named
            while around:
                sizes[around] += len(block.text)
                around = self.named[around][0]
        total = sum(len(block.text) for block in self.blocks)
        for form in sorted(self.forms):
            if 2 * sizes[form] > total and self.named[form][0] in self.cleared:
                self.cleared.add(form)


def hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or (name == "style" and value and HIDDEN.search(value)) for name, value in attrs)


def blocks_of(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    parser.clear_page_forms()
    for block in parser.blocks:
        block.framed = block.framed or block.named not in parser.cleared
    return parser.blocks


def has_list(blocks: list[Block], rules: Rules) -> bool:
    """Whether the running text of a page is in a language whose stop words are listed."""
    running = [b.text for b in blocks if not b.framed and b.linked <= rules.link_share * len(b.text)]
    words = TOKENS.findall(" ".join(running).lower())
    return sum(word in STOP_WORDS for word in words) >= rules.listed_share * max(1, len(words))


def first_label(block: Block, rules: Rules, listed: bool) -> str:
    links = block.linked > rules.link_share * len(block.text)
    if block.framed or (links and not block.article):
        return FURNITURE_BLOCK
    is_long = block.text.count(" ") + 1 >= rules.long_words
    if links and (block.heading or not is_long):
        return OPEN  # a linked title or source
    if is_long and block.article and not links:
        return CONTENT
    words = TOKENS.findall(block.text.lower())
    if not listed or 2 * sum(word[0] > "\u024f" for word in words) > len(words):  # or not in Latin letters
        size = len(block.text) + 2 * len(DENSE.findall(block.text))
        whole = size >= rules.sentence_chars and SENTENCE_END.search(block.text)
        return CONTENT if size >= rules.long_chars or whole else OPEN
    stops = sum(word in STOP_WORDS for word in words) / max(1, len(words))
    if is_long:
        return CONTENT if stops >= rules.long_stop_share else FURNITURE_BLOCK
    return CONTENT if stops >= rules.stop_share and len(words) > 3 else OPEN


def labels(blocks: list[Block], rules: Rules) -> list[str]:
    """The final label of each block.

    An open block takes the label of the nearest decided blocks before and
    after it where they agree. Where they differ it is content only inside an
    article. The edge of an article counts as content, the edge of the page as
    furniture; a menu or notice inside an article says nothing about its neighbours.
    """
    listed = has_list(blocks, rules)
    first = [first_label(block, rules, listed) for block in blocks]

    def nearest(order: range) -> list[str]:
        found, last, article = {}, FURNITURE_BLOCK, 0
        for i in order:
            if blocks[i].article != article:
                article = blocks[i].article
                last = CONTENT if article else last
            if first[i] != OPEN and not (article and blocks[i].framed):
                last = first[i]
            found[i] = last
        return [found[i] for i in range(len(blocks))]

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    return [
        own if own != OPEN else b if b == a else CONTENT if block.article else FURNITURE_BLOCK
        for own, b, a, block in zip(first, before, after, blocks)
    ]


def main_text(html: str | None, rules: Rules | None = None) -> str:
    """The content blocks of a page in order, one on each line.

    Where articles hold most of the content, blocks outside them are left out,
    unless the articles are teasers around a much longer text.
    """
    if not html:
        return ""
    found = blocks_of(html)
    rules = rules or Rules()
    content = [block for block, label in zip(found, labels(found, rules)) if label == CONTENT]
    sizes = Counter()
    for block in content:
        sizes[block.article] += len(block.text)
    outside = sizes.pop(0, 0)
    articles = sum(sizes.values()) > outside and outside < rules.story_factor * max(sizes.values())
    return "\n".join(block.text for block in content if block.article or not articles)


def extract_main_text(pages: DataFrame, rules: Rules | None = None) -> DataFrame:
    """page_id, url and main text of every page, one row for each input row.

    A null or empty page has an empty text. Other columns of pages go.
    """
    columns = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    )

    def rule(page_ids: list, urls: list, htmls: list) -> list:
        return [page_ids, urls, [main_text(html, rules) for html in htmls]]

    extracted = map_columns(columns, {"page_id": "bigint", "url": "string", "text": "string"}, rule)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
