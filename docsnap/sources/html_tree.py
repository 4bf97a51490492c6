"""A small, forgiving HTML tree for card and profile pages.

Built on the standard library's ``html.parser`` (which keeps script and
style content as text).  Elements left open end at the end of the input,
an end tag closes the nearest open element of its name, a block start tag
closes an open paragraph, a new list item closes the previous one, void
elements never take children and a self-closing slash on other elements is
ignored - the parts of HTML5 tree construction the directory pages rely
on.  Selectors are
plain functions: by tag, by class token, by exact class attribute, by id.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.attrs.get(name, default)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def text_nodes(self) -> list[str]:
        out: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return out

    def text(self) -> str:
        return "".join(self.text_nodes())

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.iter() if pred(n)]

    def find(self, pred) -> "Node | None":
        for n in self.iter():
            if pred(n):
                return n
        return None

    def next_sibling_element(self) -> "Node | None":
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in sibs[i + 1:]:
            if isinstance(c, Node):
                return c
        return None

    def next_sibling_node(self) -> "Node | str | None":
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        return sibs[i + 1] if i + 1 < len(sibs) else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "p":
                    self._close_to(i)
                    break
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "li":
                    self._close_to(i)
                    break
                if self.stack[i].tag in ("ul", "ol"):
                    break
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # HTML5 ignores the self-closing slash on non-void elements: '<div/>'
        # opens a div like '<div>'.
        if tag not in VOID:
            self.handle_starttag(tag, attrs)
            return
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def parse_marked_section(self, i, report=1):
        # HTML5 treats '<![odd[...]]>' as a comment that ends at the next '>'.
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)


def parse(html: str) -> Node:
    """Parse HTML text into a tree rooted at a '#document' node."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def has_class(name: str, tag: str | None = None):
    """Selector: elements with class token ``name`` (and tag ``tag``)."""
    return lambda n: (tag is None or n.tag == tag) and name in n.classes()


def class_is(value: str, tag: str | None = None):
    """Selector: elements whose whole class attribute is ``value``."""
    return lambda n: (tag is None or n.tag == tag) and n.attrs.get("class") == value


def tag_is(tag: str):
    """Selector: elements of tag ``tag``."""
    return lambda n: n.tag == tag


def strip(text: str) -> str:
    """Python ``str.strip``: Unicode white space."""
    return text.strip()
