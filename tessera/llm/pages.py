"""The main text of web pages, by a graphical model over the page's element tree.

Every element and every stretch of text is a node that is content or not. Signs of its own
(tag, names in its attributes, length, links) speak for one label, and potentials tie it to
its parent's. Sum-product message passing, once up and once down the tree, gives each
node's marginal; the text of the nodes that are likelier content is the result. Weights
and potentials are learnt from labelled pages of many layouts (`page_layouts`).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.arrays import map_texts
from tessera.llm.page_layouts import LABEL, labelled_pages

# Their text is never shown as text of the page.
_RAW = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "noembed", "noframes")
# Parts of a line with tags of their own, and those of them whose text is not the page's. Tags
# in _BREAKS never belong inside, so they end such a part that was left open.
_EMBEDDED = {"svg", "math", "select"}
_UNSHOWN = {"option", "text", "tspan", "desc", "metadata", "annotation", "annotation-xml"}
_BREAKS = set("article aside b big blockquote body br center code dd details div dl dt em embed fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
              "i img li main menu meta nav ol p pre ruby s section small span strike strong sub sup summary table tbody td tfoot th thead tr tt u ul var".split())
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
           "object", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# A start tag of the first kind ends an open element of the others.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    parent: int
    tag: str
    signs: list[str]
    text: list[str] = field(default_factory=list)
    linked: int = 0
    label: bool | None = None


def parse(html: str) -> list[Node]:
    """Block elements and the texts in them, parents before children.

    Follows browsers where tags are left out, wrongly nested or cut off.
    """
    nodes = [Node(-1, "html", ["tag html"])]
    open_tags: list[tuple[str, int]] = [("html", 0)]
    # `inner` is the place of an open embedded part among the open tags, or 0.
    leaf, at, links, inner = None, 0, 0, 0

    def say(raw: str) -> None:
        nonlocal leaf
        if not raw or (leaf is None and raw.isspace()):
            return
        if inner and any(t in _UNSHOWN for t, _ in open_tags[inner:]):
            return
        if leaf is None:
            holder = open_tags[-1][1]
            leaf = len(nodes)
            nodes.append(Node(holder, "#text", [], label=nodes[holder].label))
        nodes[leaf].text.append(raw)
        nodes[leaf].linked += len(raw) * (links > 0)

    while at < len(html):
        found = _MARKUP.search(html, at)
        say(html[at:found.start()] if found else html[at:])
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "br":
                say(" ")
            if any(t == tag for t, _ in open_tags[1:]):
                while True:
                    closed, holder = open_tags.pop()
                    links -= closed == "a"
                    leaf = leaf if holder == open_tags[-1][1] else None
                    if closed == tag:
                        break
                inner = inner if inner < len(open_tags) else 0
            continue
        if inner and tag in _BREAKS:
            links -= sum(t == "a" for t, _ in open_tags[inner:])
            del open_tags[inner:]
            inner = 0
        if (inner or tag in ("svg", "math")) and found[3].endswith("/"):
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            say(" ")
            continue
        if inner and tag in _VOID:
            continue
        if tag in _EMBEDDED and not inner:
            inner = len(open_tags)
        if inner or tag in _INLINE:
            open_tags.append((tag, open_tags[-1][1]))
            links += tag == "a"
            continue
        leaf = None
        if tag in _VOID or tag == "html":
            continue
        for i in range(len(open_tags) - 1, 0, -1):
            above = open_tags[i][0]
            if above in _ENDS.get(tag, ("p",)) or above == "p":
                links -= sum(t == "a" for t, _ in open_tags[i:])
                del open_tags[i:]
                break
            if above not in _INLINE:
                break
        parent, attributes = open_tags[-1][1], found[3]
        signs = ["tag " + tag] + ["hidden"] * bool(_HIDDEN.search(attributes))
        for value in _NAMES.findall(attributes):
            signs += {"name " + part.lower() for part in _PART.findall("".join(value))}
        label = f"{LABEL}1" in attributes if LABEL in attributes else nodes[parent].label
        nodes.append(Node(parent, tag, signs, label=label))
        open_tags.append((tag, len(nodes) - 1))
    for node in nodes:
        if node.text:
            node.signs = _text_signs("".join(node.text), node.linked, nodes[node.parent].tag)
    return nodes


def _text_signs(text: str, linked: int, tag: str) -> list[str]:
    words = len(text.split())
    size = next(str(n) for n in (3, 10, 30, 100, 10**12) if words <= n)
    share = "most" if 2 * linked > len(text) else "some" if linked else "none"
    return ["in " + tag, "words " + size, "links " + share, "sentence" if text.rstrip()[-1:] in tuple(".!?…:;\"”") else "phrase"]


@dataclass
class Model:
    """Weight of each sign, and log-potentials [is text][parent's label][own label]."""

    weights: dict[str, float]
    ties: list[list[list[float]]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability that each node is content, given the whole tree."""
        own = [[0.0, sum(self.weights.get(s, 0.0) for s in n.signs)] for n in nodes]
        up = [[0.0, 0.0] for _ in nodes]
        below = [list(x) for x in own]
        for i in range(len(nodes) - 1, 0, -1):
            tie, parent = self.ties[nodes[i].tag == "#text"], nodes[i].parent
            up[i] = [_log_sum(tie[label][0] + below[i][0], tie[label][1] + below[i][1]) for label in (0, 1)]
            below[parent][0] += up[i][0]
            below[parent][1] += up[i][1]
        belief = [below[0]]
        for i in range(1, len(nodes)):
            tie, parent = self.ties[nodes[i].tag == "#text"], belief[nodes[i].parent]
            rest = [parent[0] - up[i][0], parent[1] - up[i][1]]
            belief.append([below[i][label] + _log_sum(rest[0] + tie[0][label], rest[1] + tie[1][label]) for label in (0, 1)])
        return [1 / (1 + exp(max(-700.0, min(700.0, b[0] - b[1])))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(max(low - high, -700.0)))


def train(pages: list[str], rounds: int = 300) -> Model:
    """Logistic weights for the signs, and potentials from how labels follow each other."""
    trees = [parse(page) for page in pages]
    ties = np.ones((2, 2, 2))
    for tree in trees:
        tree[0].label = True
        for node in tree[1:]:
            node.label = tree[node.parent].label if node.label is None else node.label
            ties[int(node.tag == "#text"), int(tree[node.parent].label), int(node.label)] += 1
    nodes = [n for tree in trees for n in tree[1:]]
    names = {s: i for i, s in enumerate(dict.fromkeys(s for n in nodes for s in n.signs))}
    row, column = np.array([(i, names[s]) for i, n in enumerate(nodes) for s in n.signs]).T
    truth, weights, slopes = np.array([n.label for n in nodes], float), np.zeros(len(names)), np.full(len(names), 1e-6)
    for _ in range(rounds):
        error = truth - 1 / (1 + np.exp(-np.bincount(row, weights[column], len(nodes))))
        slope = np.bincount(column, error[row], len(names)) - 0.5 * weights
        slopes += slope**2
        weights += 0.5 * slope / np.sqrt(slopes)
    # How much likelier a label is under its parent's than on the whole, which the signs tell.
    usual = ties.sum(axis=1, keepdims=True) / ties.sum(axis=(1, 2), keepdims=True)
    shares = np.log(ties / ties.sum(axis=2, keepdims=True) / usual)
    return Model(dict(zip(names, weights.tolist())), shares.tolist())


def main_text(html: str, model: Model) -> str:
    nodes = parse(html)
    blocks = [" ".join(unescape("".join(n.text)).split()) for n, p in zip(nodes, model.marginals(nodes)) if n.text and p > 0.5]
    return "\n".join(b for b in blocks if b)


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None, model: Model | None = None) -> DataFrame:
    """Add `text`, the page's main text, and `n_chars`, its length in code points.

    Blocks are joined by line ends, with white space inside them made single spaces. NULL,
    empty and contentless pages give ''. Without a model, one is trained on `labelled_pages`.
    """
    model = model or train(labelled_pages())

    def make():
        def compute(column):
            texts = [main_text(page, model) for page in column.to_pylist()]
            return [texts, [len(t) for t in texts]]

        return compute

    return map_texts(pages, html, "text string, n_chars long", make, keep)
