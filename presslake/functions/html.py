"""Lenient HTML reading for card splitting and field extraction.

Spark has no HTML parser, so the page and card jobs run this module inside
Arrow-batched Python tasks. It builds a small element tree on top of the
standard library tokenizer with these rules:

* void elements close at once;
* an end tag closes everything back to its nearest open match;
* an end tag with no open match is ignored;
* ``p`` and ``li`` never close their siblings implicitly;
* ``script`` and ``style`` hold only raw text;
* adjacent text is merged into one node.

Every walk is iterative, so deeply nested markup cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# HTML elements that never have content or an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
     "param", "source", "track", "wbr"]
)

# Elements whose content is raw text, not markup.
RAW_TEXT_TAGS = frozenset(["script", "style"])

# Tags as nearly all markup has them: in lower case, attributes in double quotes after one space, no entities.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")


class Text(str):
    """A visible text node."""


class RawText(str):
    """The text content of a script or style element; never visible text."""


class Comment(str):
    """An HTML comment."""


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]
        self.open = Counter()  # elements on the stack by tag, so that an end tag without one costs nothing

    def _append(self, node):
        self.stack[-1].children.append(node)

    def _element(self, tag, attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        return Element(tag, values)

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        self._append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._append(self._element(tag, attrs))

    def handle_endtag(self, tag):
        while self.open[tag]:
            closed = self.stack.pop().tag
            self.open[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data):
        top = self.stack[-1]
        kind = RawText if top.tag in RAW_TEXT_TAGS else Text
        children = top.children
        if children and type(children[-1]) is kind:
            children[-1] = kind(children[-1] + data)
        else:
            children.append(kind(data))

    def handle_comment(self, data):
        self._append(Comment(data))

    # Plain tags are read by one pattern each. All others are left to the tokenizer's own, slower rules.

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in RAW_TEXT_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]))
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section is a comment up to the next '>'
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def unknown_decl(self, data):
        # A CDATA section is text; other declarations are not.
        if data.upper().startswith("CDATA["):
            self.handle_data(data[len("CDATA["):])


def parse(markup: str) -> Element:
    """Parse a page or fragment into a tree rooted at a synthetic document node."""
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.root


def matches(el: Element, tag, attr, value) -> bool:
    """Selector test: tag if set, and attribute equal to value.

    ``class`` matches any one whitespace-separated class token. An attribute
    with no value asks only for the attribute's presence.
    """
    if tag is not None and el.tag != tag.lower():
        return False
    if attr is None:
        return True
    have = el.attrs.get(attr.lower())
    if have is None:
        return False
    if value is None:
        return True
    if attr.lower() == "class":
        return value in have.split()
    return have == value


def descendants(el: Element):
    """Descendant elements of ``el`` in document order, without ``el`` itself."""
    stack = [c for c in reversed(el.children) if type(c) is Element]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(c for c in reversed(node.children) if type(c) is Element)


def find_all(el: Element, selector) -> list[Element]:
    tag, attr, value = selector
    return [d for d in descendants(el) if matches(d, tag, attr, value)]


def find_first(el: Element, selector):
    tag, attr, value = selector
    for d in descendants(el):
        if matches(d, tag, attr, value):
            return d
    return None


def follow_path(el: Element, path):
    """Walk a path of selectors, each step the first match inside the previous.

    Returns ``(element, None)`` or ``(None, index_of_failed_step)``.
    """
    cur = el
    for i, step in enumerate(path):
        cur = find_first(cur, step)
        if cur is None:
            return None, i
    return cur, None


def text_of(el: Element) -> str:
    """Visible text: each text node stripped, joined with no separator.

    Comments and script or style content contribute nothing.
    """
    parts = []
    stack = [el]
    while stack:
        node = stack.pop()
        if type(node) is Element:
            stack.extend(reversed(node.children))
        elif type(node) is Text:
            s = node.strip()
            if s:
                parts.append(s)
    return "".join(parts)


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return s.replace("&", "&amp;").replace('"', "&quot;")


def _start_tag(el: Element) -> str:
    attrs = "".join(f' {k}="{_escape_attr(v)}"' for k, v in el.attrs.items())
    return f"<{el.tag}{attrs}>"


def to_html(el: Element, inner: bool = False) -> str:
    """Serialise an element (or only its content) back to markup."""
    out = []
    stack = list(reversed(el.children)) if inner else [el]
    while stack:
        node = stack.pop()
        if isinstance(node, str) and type(node) is not str:
            if type(node) is Text:
                out.append(_escape_text(node))
            elif type(node) is RawText:
                out.append(node)
            else:
                out.append(f"<!--{node}-->")
        elif type(node) is str:
            out.append(node)
        else:
            out.append(_start_tag(node))
            if node.tag in VOID_TAGS:
                continue
            stack.append(f"</{node.tag}>")
            stack.extend(reversed(node.children))
    return "".join(out)

