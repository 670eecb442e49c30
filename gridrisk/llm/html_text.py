"""Main text of web pages by two-pass block rules.

Pass one splits a page into blocks at its block elements and decides each block by its
place, length, link density and stop-word density. Short blocks that this leaves open
take, in pass two, the label of the nearest decided block of the same part of the page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|textarea|select|iframe|title|object"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.I | re.S)
LONE = re.compile(r"(?P<text>[^<]+|<)(?P<tag>(?!))?")
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'|[\"']", re.S)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "button h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
# Elements whose start ends an open one of these, whose end tags are optional.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
ENDS |= dict.fromkeys(("tbody", "thead", "tfoot"), {"td", "th", "tr", "tbody", "thead", "tfoot"})
# Elements that hold no article text, and those that hold the article.
OUTSIDE = frozenset("nav footer aside menu dialog button".split())
INSIDE = frozenset("article main".split())
SECTIONS = OUTSIDE | INSIDE
# Words in class, id and role attributes that mark parts around the article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|sidebar|social|"
    r"sponsored|subscribe|toolbar|widget)(?:$|[_-])", re.I)
# Names that tell how a page or article is laid out, not what the element is.
LAYOUT_NAMES = re.compile(r"^(?:has|no|with|without)[_-]|comments?[_-](?:open|closed)$|content[_-]sidebar|sidebar[_-]content", re.I)
# Readers' texts, which can be longer than the article.
TALK_NAMES = re.compile(r"(?:^|[_-])(?:comments?|replies)(?:$|[_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Function words of languages that separate words by spaces.
STOP_WORDS = frozenset(
    # English
    "a about above after again against all also although always am among an and another any are as at be became because "
    "become been before being below between both but by can cannot could did do does doing done down during each either else "
    "enough even ever every few first for from further get had has have having he hence her here hers herself him himself his "
    "how however i if in into is it its itself just least less many may me might mine more most much must my myself neither "
    "never no nor not now of off often on once one only or other others our ours out over own per quite rather same shall she "
    "should since so some still such than that the their theirs them themselves then there therefore these they this those "
    "though through thus to too toward towards under unless until up upon us very was we were what whatever when where whether "
    "which while who whom whose why will with within without would yet you your yours yourself "
    # French
    "ai ainsi alors après au aucun aussi autre autres aux avaient avait avant avec avez avons bien c car ce ceci cela celle ces "
    "cet cette chaque chez comme comment contre d dans de depuis des deux donc dont du elle elles en encore entre es est et eu "
    "eux fait fois font il ils j je jusque l la le les leur leurs lui là m ma mais me mes moi moins mon même n ne ni nos notre "
    "nous on ont ou où par parce pas pendant peu peut plus pour pourquoi qu quand que quel quelle qui s sa sans se sera ses si "
    "son sont sous sur ta te tes toi ton tous tout toute toutes très tu un une vers vos votre vous y à était étaient été être "
    # German
    "aber alle allem allen aller alles als also am an ander andere anderen auch auf aus bei beim bin bis bist da damit dann das "
    "dass dein dem den denn der des dich die dies diese diesem diesen dieser dieses dir doch dort du durch ein eine einem einen "
    "einer eines er es etwas euch euer für gegen gewesen hab habe haben hat hatte hatten hier hin hinter ich ihm ihn ihnen ihr "
    "ihre ihrem ihren ihrer im in ins ist jede jedem jeden jeder jedes jener jetzt kann kein keine keinen können man manche mehr "
    "mein meine mich mir mit muss nach nicht nichts noch nun nur ob oder ohne sehr sein seine seinem seinen seiner selbst sich "
    "sie sind so solche soll sondern sonst über um und uns unser unter viel vom von vor war waren warum was weil welche wenn wer "
    "werde werden wie wieder will wir wird wo wurde wurden während würde zu zum zur zwar zwischen "
    # Spanish
    "a al algo algunos ante antes aquí así aunque bajo cada como con contra cual cuando cómo de del desde donde dos durante e el "
    "ella ellas ellos en entre era eran es esa ese eso esta estaba estado estas este esto estos está están fue fueron ha había "
    "han hasta hay la las le les lo los me mi mientras mucho muy más ni no nos nosotros o os otra otro otros para pero poco por "
    "porque pues que quien qué se sea ser si sido sin sobre son su sus sí también tan tanto te tiene tienen todo todos tu un una "
    "uno unos y ya yo él "
    # Italian and Portuguese
    "agli ai al alla alle anche che chi ci come con cui da dal dalla degli dei del della delle di dove e ed era gli ha hanno ho i "
    "il io l la le lo loro ma mi nei nel nella non o per perché più quale quando quella quello questa questo se si sono su sua "
    "suo tra tutti un una à ao aos as até com das do dos ela ele em entre essa esse esta este eu foi isso isto já mais mas me "
    "mesmo muito na nas nem no nos não nós o os ou para pela pelo por quem são ser seu seus sem sua suas também tem um uma você "
    # Dutch, Swedish, Danish, Norwegian
    "aan als bij dat de deze die dit door een en er geen had heeft het hij hun ik in is je kan maar meer met naar niet nog of om "
    "onder ook op over te tot uit van veel voor waren wat werd wordt worden ze zich zij zijn zo alla att av blev den denna det "
    "detta där efter eller ett från för han har hon inte jag kan men mot när och om på sig sin som till under var vi vid är af "
    "at blev da de der deres efter et fra ham hans hun hvor ikke jeg og også sig ved å etter være "
    # Polish, Czech, Turkish
    "ale być był była było co czy dla do gdy go i ich jak jako jego jej jest już lub ma może na nie niż o od oraz po pod przez "
    "przy się są tak także tego ten to tym w we z za ze że aby až byl byla bylo být co jako je jeho jejich jsem jsou k která "
    "které který není nebo pro při s se si své také tento v však za že bir bu da daha de değil gibi her için ile ise kadar ki "
    "olan olarak sonra ve veya çok "
    # Russian, Ukrainian, Greek
    "а без более бы был была были было быть в вам вас во вот все всё вы где да для до его ее её если есть еще ещё же за и из или "
    "им их к как когда которая которые который ли мы на не него нет но о об он она они от по под при с со так также то того "
    "только у уже что чтобы эта эти это этот я або але був була від він вона вони де є з та таким також це цей що як які й і "
    "από αυτό για δεν είναι η θα και με να ο οι που σε στην στο στον τα τη την της το τον του των ως".split())

SHORT = 70             # characters; shorter blocks are open
LONG = 200             # characters; from here a fair share of stop words is enough
MAX_LINKS = 0.5        # share of characters inside links
CLEARLY = 3            # so many times the text elsewhere shows that a marked element wraps the article
FEW_STOPS, MANY_STOPS = 0.15, 0.3
KNOWN = 0.08           # share of stop words from which a page's language is one of those above
WORDS = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?…؟۔।](?:\W|$)|[。！？]|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{20}")
# Chinese, Japanese and Korean characters, each of which says as much as three letters.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass
class Part:
    """A stretch of the page with the same innermost article or surroundings."""

    parent: Part | None = None
    outside: bool = False                 # surely no article text
    doubtful: bool = False                # a form, or marked by its names: surroundings unless it wraps the article
    names: frozenset[str] = frozenset()   # the marking names
    inside: str = ""                      # the article or main element around it
    talk: bool = False
    holds_article: bool = False           # an article or main element begins in it
    prose: float = 0.0                    # characters outside links
    place: str = ""

    def opened(self, tag: str, attrs: str) -> Part:
        """The part inside a new element: this one unless the element changes the place."""
        if self.outside or tag in ("html", "head", "body"):
            return self
        if tag in OUTSIDE or tag == "header" and not self.inside:
            return Part(self, outside=True)
        names = frozenset(n for found in NAMES.findall(attrs) for n in "".join(found).lower().split()
                          if OUTSIDE_NAMES.search(n) and not LAYOUT_NAMES.search(n))
        if tag in INSIDE:
            around = self
            while around is not None and not around.holds_article:
                around.holds_article, around = True, around.parent
        inside = "main" if "main" in (tag, self.inside) else tag if tag in INSIDE else self.inside
        if names or tag == "form":
            return Part(self, doubtful=True, names=names, inside=inside, talk=self.talk or any(map(TALK_NAMES.search, names)))
        return self if inside == self.inside else Part(self, inside=inside, talk=self.talk)


def place_parts(parts: list[Part]) -> None:
    """Set every part's place; ``parts`` has each part after its parent.

    Forms and elements with marking names are surroundings, unless they hold the article.
    The names of those that do mark nothing on this page.
    """
    def place(wrappers: set[int], names: frozenset[str]):
        for p in parts:
            harmless = id(p) in wrappers or (p.names <= names if p.names else p.holds_article)
            out = p.outside or p.doubtful and not harmless or p.parent is not None and p.parent.place == "out"
            p.place = "out" if out else "in" if p.inside else ""

    def rank(p: Part) -> tuple[bool, int, float]:
        # A marked article element that is short beside the open text is a teaser.
        teaser = p.place == "out" and p.prose * CLEARLY < open_text
        level = 2 if p.inside == "main" else int(p.inside == "article" and not teaser)
        return not p.talk and (level > 0 or p.prose >= SHORT), level, p.prose * (1 if p.place == "out" else CLEARLY)

    place(set(), frozenset())
    open_text = max((p.prose for p in parts if p.place != "out"), default=0.0)
    best = max((p for p in parts if not p.outside and p.prose), key=rank, default=None)
    if best is None or best.place != "out":
        return
    wrappers, names = set(), frozenset()
    while best is not None:
        wrappers.add(id(best))
        names |= best.names
        best = best.parent
    place(wrappers, names)


def tokens(page: str) -> Iterator[re.Match]:
    """The tags and texts of a page.

    A tag that never ends is text. Looking for its end can take the rest of the page, so what
    lies on the way is remembered: another tag that begins there, outside its quotes, never
    ends either.
    """
    last_end = page.rfind(">")
    endless: list[tuple[int, int, list[int], list[int]]] = []  # first and last place, quotes between them

    def never_ends(at: int) -> bool:
        for first, last, opened, closed in endless:
            if first <= at < last:
                before = bisect_right(opened, at) - 1
                if before < 0 or closed[before] <= at:
                    return True
        return False

    at = 0
    while at < len(page):
        if page[at] == "<" and (at > last_end or endless and never_ends(at)):
            token = LONE.match(page, at)
        else:
            token = TOKEN.match(page, at)
            if token[0] == "<" and page[at + 1:at + 2].isalpha():
                quotes, last = [], len(page)
                for quote in QUOTED.finditer(page, at):
                    if len(quote[0]) == 1:  # never closed
                        last = quote.start()
                        break
                    quotes.append(quote.span())
                endless.append((at, last, [a for a, _ in quotes], [b for _, b in quotes]))
        yield token
        at = token.end()


def blocks(page: str) -> list[tuple[str, float, str, int]]:
    """``(text, link density, place, part)`` of every block in page order.

    The place is ``out`` (menus, footers, adverts and the like), ``in`` (article) or empty;
    blocks of one part have the same innermost article or surroundings.
    """
    texts: list[str] = []
    linked = in_link = 0
    parts = [Part()]
    found: list[tuple[str, float, Part]] = []
    stack: list[tuple[str, Part]] = [("", parts[0])]  # open block elements
    at: dict[str, list[int]] = defaultdict(list)      # their places in the stack by name
    sections = [0]                                    # those that only their own end tag or that of another section closes

    def finish():
        nonlocal texts, linked
        text = " ".join("".join(texts).split())
        if text:
            density, part = min(1.0, linked / len(text)), stack[-1][1]
            found.append((text, density, part))
            if density <= MAX_LINKS:
                part.prose += len(text) * (1 - density)
        texts, linked = [], 0

    def close():
        tag, _ = stack.pop()
        at[tag].pop()
        if sections[-1] == len(stack):
            sections.pop()

    for token in tokens(page):
        text, tag = token["text"], token["tag"]
        if text is not None:
            text = html.unescape(text)
            texts.append(text)
            if in_link:
                linked += len(text.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append(" ")
        elif tag == "a":
            in_link = not token["close"]
        if tag not in BLOCK_TAGS:
            continue
        finish()
        in_link = 0
        if token["close"]:
            if tag == "form" and stack[-1][0] == "p":
                close()
            start = at[tag][-1] if at[tag] else 0
            # Elements that began inside a form outlast its end tag.
            if start and (start == len(stack) - 1 or tag != "form" and (tag in SECTIONS or start > sections[-1])):
                while len(stack) > start:
                    close()
            continue
        if stack[-1][0] == "p":
            close()
        while stack[-1][0] in ENDS.get(tag, ()):
            close()
        if tag == "hr":
            continue
        part = stack[-1][1].opened(tag, token["attrs"])
        if part is not stack[-1][1]:
            parts.append(part)
        if tag in SECTIONS:
            sections.append(len(stack))
        at[tag].append(len(stack))
        stack.append((tag, part))
    finish()
    place_parts(parts)
    numbers = {id(p): i for i, p in enumerate(parts)}
    return [(text, density, part.place, numbers[id(part)]) for text, density, part in found]


def size(text: str) -> int:
    """The length in letters of an alphabet."""
    return len(text) + 2 * len(DENSE.findall(text))


def stop_share(text: str) -> float:
    words = WORDS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_label(text: str, density: float, place: str, known: bool = True) -> bool | None:
    """Whether a block is main text; None if it is too short or has too few stop words to tell.

    In a language without ``known`` stop words, sentences tell main text.
    """
    if place == "out":
        return False
    if density > MAX_LINKS:
        # Inside the article, a whole sentence is text even if all of it is a link.
        return place == "in" and size(text) >= SHORT and SENTENCE_END.search(text) is not None
    if size(text) < SHORT:
        return None
    if place == "in":
        return True
    if not known:
        return SENTENCE_END.search(text) is not None
    stops = stop_share(text)
    if stops >= (FEW_STOPS if size(text) >= LONG else MANY_STOPS):
        return True
    if stops < FEW_STOPS:
        return False
    # Between the bounds, a whole sentence is main text and the rest is left to its neighbours.
    return True if SENTENCE_END.search(text) else None


def main_text(page: str | None) -> str:
    """The main text's blocks joined by single spaces; empty for NULL or if there are none."""
    found = blocks(page or "")
    free = " ".join(text for text, density, place, _ in found if not place and density <= MAX_LINKS)
    known = not free or stop_share(free) >= KNOWN
    first = [first_label(text, density, place, known) for text, density, place, _ in found]
    kept = []
    before: dict[int, tuple[int, bool]] = {}
    after: list[tuple[int, bool] | None] = [None] * len(found)
    coming: dict[int, tuple[int, bool]] = {}
    for i in range(len(found) - 1, -1, -1):
        after[i] = coming.get(found[i][3])
        if first[i] is not None:
            coming[found[i][3]] = (i, first[i])
    for i, (text, _, place, part) in enumerate(found):
        label = first[i]
        if label is None:
            # Of two equally near blocks the next one counts: a heading belongs to what follows.
            near = [(abs(j - i), j < i, good) for j, good in filter(None, (before.get(part), after[i]))]
            label = min(near)[2] if near else place == "in" or size(text) >= SHORT
        else:
            before[part] = (i, label)
        if label:
            kept.append(text)
    return " ".join(kept)


def extracted(pages: DataFrame, page: str = "html") -> DataFrame:
    """The pages with ``text`` and its length ``n_chars`` in place of the HTML column.

    Other columns pass through, except that an input column named ``text`` or ``n_chars``
    is replaced. NULL and empty pages have an empty text.
    """
    others = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, "text"])

    return pages.select(*others, page).mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
