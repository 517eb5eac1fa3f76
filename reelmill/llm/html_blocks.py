"""Extract text blocks from a web page, tolerating malformed or truncated HTML."""

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_SCHEMA = (
    "struct<text string, words int, link_density double, heading int, prose int, "
    "in_article int, in_furniture int, group_share double>"
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
_CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section".split()
)
# Elements that delimit a block. All others, including unknown ones, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address body center details dialog dl fieldset figure head hgroup hr html legend menu ol "
    "summary table tbody tfoot thead tr ul".split()
).union(_HEADING_TAGS, _PROSE_TAGS, _CONTAINER_TAGS)

# Tags, and keywords in class, id or role, that identify article content or boilerplate.
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# A headline with fewer surrounding words than this may be a site name or a form title.
_MIN_UNMARKED_ARTICLE_WORDS = 50

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_STATE_NAME_PATTERN = re.compile(r"\b(?:has|no|with|is|tag|category)[-_][\w-]*")
# Eight digits already exceed the largest code point, and Python refuses to parse thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_QUOTED_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class _Scope(NamedTuple):
    """Parser state for the text inside an open element.

    `heading` is the enclosing heading's tag. `furniture` is the content offset of the innermost
    enclosing boilerplate element, or 0 if there is none.
    """

    tag: str = ""
    containers: tuple[int, int] = (-1, -1)
    unseen: bool = False
    linked: bool = False
    heading: str = ""
    prose: bool = False
    in_article: bool = False
    furniture: int = 0

    @property
    def group(self) -> int:
        """The enclosing container's offset. A container holding text directly counts as a paragraph."""
        return self.containers[not (self.prose or self.heading)]

    def enter(self, tag: str, attributes: str, position: int) -> "_Scope":
        names = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        boilerplate_hints = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        # An article's header holds its headline, so it is not boilerplate; nor is a wrapper of <main>.
        boilerplate_hints -= {"header"} if self.in_article else set()
        outer_heading = "" if tag in _BLOCK_TAGS else self.heading
        boilerplate_offset = position if boilerplate_hints else self.furniture
        return _Scope(
            tag,
            (
                (position, self.containers[0])
                if tag in _CONTAINER_TAGS
                else self.containers
            ),
            self.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            self.linked or (tag == "a" and "href" in attributes.lower()),
            tag if tag in _HEADING_TAGS else outer_heading,
            tag in _PROSE_TAGS or (self.prose and tag not in _CONTAINER_TAGS),
            self.in_article or tag in _ARTICLE_TAGS or bool(names & _ARTICLE_NAMES),
            0 if tag == "main" else boilerplate_offset,
        )


class _Block(NamedTuple):
    """A text block's `words`, its `linked` word count, and the scope of its longest fragment."""

    words: list[str]
    linked: int
    scope: _Scope


def _is_hidden(attributes: str) -> bool:
    unquoted = _QUOTED_PATTERN.sub("", attributes)
    return bool(
        _HIDDEN_STYLE_PATTERN.search(attributes)
        or _HIDDEN_ATTRIBUTE_PATTERN.search(unquoted)
    )


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in class, id and role, ignoring state modifiers such as 'has-sidebar'."""
    values = _STATE_NAME_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", values)}


def extract_text_blocks(page: str | None) -> list[dict]:
    """Return the text runs between block-level tags as `BLOCK_SCHEMA` records, in document order.

    Character references are decoded, whitespace and line breaks collapse to single spaces, and
    empty blocks are dropped. `link_density` is the fraction of words inside links. `in_article` is
    1 in a marked article, -1 outside it, and 0 if the page marks none. `group_share` is the unlinked
    word count of the block's container divided by the largest such count, or -1 on a flat page.
    """
    page = page or ""
    scopes = [_Scope()]
    open_tags = Counter()
    runs = [[]]
    position = 0

    def append_text(text: str) -> None:
        if text and not scopes[-1].unseen:
            runs[-1].append(
                (html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)), scopes[-1])
            )

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed = scopes.pop().tag
            open_tags[closed] -= 1
            if closed == tag:
                break

    for markup in _MARKUP_PATTERN.finditer(page):
        append_text(page[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag, attributes = markup["tag"].lower(), markup["attributes"]
        if tag == "br":
            append_text(" ")
        elif tag in _BLOCK_TAGS:
            runs.append([])
            close_tag("p")
        if markup["end"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if tag == "a" or (tag in _OPTIONAL_END_TAGS and scopes[-1].tag == tag):
                close_tag(tag)
            scopes.append(scopes[-1].enter(tag, attributes, position))
            open_tags[tag] += 1
    append_text(page[position:])
    return _compute_block_features(_unmark_article_wrapper(_tokenize_runs(runs)))


def _tokenize_runs(runs: list[list[tuple[str, _Scope]]]) -> list[_Block]:
    blocks = []
    for run in filter(None, runs):
        words = "".join(text for text, _ in run).split()
        if words:
            block_scope = max(run, key=lambda fragment: len(fragment[0].strip()))[1]
            n_linked = min(
                len(words),
                sum(len(text.split()) for text, scope in run if scope.linked),
            )
            blocks.append(_Block(words, n_linked, block_scope))
    return blocks


def _unmark_article_wrapper(blocks: list[_Block]) -> list[_Block]:
    """Clear the boilerplate flag from an element that wraps the article.

    Some sites wrap the whole page in one form, or in a div with a name like 'content-sidebar-wrap'.
    Such an element contains the headline and has more words of its own than appear outside all
    boilerplate. Boilerplate nested inside it stays flagged.
    """
    unlinked_counts = Counter()
    for words, n_linked, scope in blocks:
        unlinked_counts[scope.furniture] += len(words) - n_linked
    headlines = [
        scope
        for words, n_linked, scope in blocks
        if scope.heading == "h1" and n_linked < len(words)
    ]
    if _has_article(blocks) or not all(scope.furniture for scope in headlines):
        return blocks
    candidate_offsets = [
        scope.furniture
        for scope in headlines
        if scope.in_article
        or unlinked_counts[scope.furniture] >= _MIN_UNMARKED_ARTICLE_WORDS
    ]
    wrapper_offset = max(
        [0, *candidate_offsets], key=lambda offset: unlinked_counts[offset]
    )
    return [
        _Block(
            words,
            n_linked,
            scope._replace(furniture=0) if scope.furniture == wrapper_offset else scope,
        )
        for words, n_linked, scope in blocks
    ]


def _has_article(blocks: list[_Block]) -> bool:
    return any(scope.in_article and not scope.furniture for *_, scope in blocks)


def _compute_block_features(blocks: list[_Block]) -> list[dict]:
    unlinked_counts = Counter()
    has_article = _has_article(blocks)
    for words, n_linked, scope in blocks:
        unlinked_counts[scope.group] += 0 if scope.furniture else len(words) - n_linked
    is_flat = len(unlinked_counts) == 1 and not any(
        scope.in_article or scope.furniture for *_, scope in blocks
    )
    max_count = max([1, *unlinked_counts.values()])
    return [
        {
            "text": " ".join(words),
            "words": len(words),
            "link_density": n_linked / len(words),
            "heading": int(bool(scope.heading)),
            "prose": int(scope.prose),
            "in_article": 1 if scope.in_article else -has_article,
            "in_furniture": int(bool(scope.furniture)),
            "group_share": (
                -1.0 if is_flat else unlinked_counts[scope.group] / max_count
            ),
        }
        for words, n_linked, scope in blocks
    ]
