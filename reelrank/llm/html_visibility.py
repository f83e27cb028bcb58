"""Resolve the CSS properties that control the visibility and text layout of HTML elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from reelrank.llm.html_tree import Element, Step, TreeBuilder, run_trampoline

# Elements whose content browsers do not render: metadata, code, and fallbacks for embedded media.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align|list-style)(?:-type)?\s*:"
    r"\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_SCREEN_MEDIA_QUERY = re.compile(
    r"(?is)\s*@media\s(?:.*,)?\s*+(?:only\s+)?(?:screen|all)\s*+(?:,.*)?"
)
_ARGUMENTS = re.compile(r"\([^()]*\)")
_SELECTOR_PART = re.compile(r"\*|[.#]?[\w-]+|\[[\w-]+(?:=[\w-]*)?\]")

# A set of simple selectors in CSS syntax, e.g. p, .note, #top, [lang=en].
SimpleSelectors = frozenset[str]


def _get_simple_selectors(element: Element) -> SimpleSelectors:
    attributes = element.attributes
    selectors = [element.tag, f"#{attributes.get('id', '')}", "*"]
    selectors += (f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors += f"[{name}]", f"[{name}={value}]"
    return frozenset(selectors)


class Selector(NamedTuple):
    """A CSS selector as (compound selector, follows a child combinator) steps, outermost first."""

    steps: tuple[tuple[SimpleSelectors, bool], ...]

    @classmethod
    def parse(cls, text: str) -> Selector | None:
        """Parse a selector, or return None if it is unsupported.

        Sibling combinators, pseudo-classes and partial attribute matches are not supported.
        """
        steps, is_child = [], False
        for compound in re.sub("[\"']", "", text).replace(">", " > ").split():
            if compound != ">":
                parts = _SELECTOR_PART.findall(compound)
                if "".join(parts) != compound:
                    return None
                simple_selectors = (
                    part.lower() if part[0].isalpha() else part for part in parts
                )
                steps.append((frozenset(simple_selectors), is_child))
            is_child = compound == ">"
        return cls(tuple(steps)) if steps else None

    @property
    def specificity(self) -> tuple[int, int, int]:
        """CSS specificity as counts of (ids, classes and attributes, tags)."""
        prefixes = [part[0] for compound, _ in self.steps for part in compound]
        return (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            sum(map(str.isalpha, prefixes)),
        )


class Declaration(NamedTuple):
    """A CSS declaration. Instances sort by cascade precedence, so the greatest one wins."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    place: tuple[int, int]
    name: str
    value: str


# Selector steps, indexed by their rarest simple selector so each element tests few candidates.
Transitions = dict[str, dict[SimpleSelectors, "_Stage"]]


@dataclass(eq=False)
class _Stage:
    """A selector trie node: the declarations of selectors ending here, and outgoing transitions."""

    declared: dict[str, Declaration] = field(default_factory=dict)
    children: Transitions = field(default_factory=dict)
    descendants: Transitions = field(default_factory=dict)


def _parse_declarations(
    body: str, selector: Selector | None = None, rule_idx: int = 0
) -> list[Declaration]:
    """Parse the declarations of a rule, or of an inline `style` attribute if `selector` is None."""
    precedence = (False, selector.specificity) if selector else (True, ())
    return [
        Declaration(bool(important), *precedence, (rule_idx, position), name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(body.lower())
        )
    ]


def _iter_screen_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, declarations) for rules that apply unconditionally to screen media."""
    tokens = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
    depth = 0
    for i in range(1, len(tokens), 2):
        selectors = tokens[i - 1].rpartition(";")[2]
        if tokens[i] == "}":
            depth = max(depth - 1, 0)
        elif depth or not _SCREEN_MEDIA_QUERY.fullmatch(selectors):
            if depth == 0 and _DECLARATION.search(tokens[i + 1].lower()):
                yield selectors, tokens[i + 1]
            depth += 1


class StyleResolver:
    """Resolves display, visibility, white-space, text-align and list-style for a page's elements.

    In increasing order of precedence, values come from the `hidden` attribute or a closed dialog,
    embedded stylesheet rules (by specificity, then source order), the `style` attribute, and
    `!important` declarations. External stylesheets, scripts and selectors that `Selector` does not
    support are ignored. The body is always visible, since pages only hide it while loading.
    """

    def __init__(self, tree: TreeBuilder) -> None:
        self._tree, self._start = tree, _Stage()
        rules = [
            (selector, body)
            for sheet in tree.stylesheets
            for selectors, body in _iter_screen_rules(sheet)
            for selector in map(
                Selector.parse, _ARGUMENTS.sub("()", selectors).split(",")
            )
            if selector
        ]
        part_counts = Counter(
            part for rule in rules for compound, _ in rule[0].steps for part in compound
        )
        for rule_idx, (selector, body) in enumerate(rules):
            stage = self._start
            for compound, is_child in selector.steps:
                transitions = stage.children if is_child else stage.descendants
                stage = transitions.setdefault(
                    min(compound, key=part_counts.get), {}
                ).setdefault(compound, _Stage())
            for decl in _parse_declarations(body, selector, rule_idx):
                stage.declared[decl.name] = max(
                    decl, stage.declared.get(decl.name, decl)
                )
        # Stages matched by the current element's ancestors whose descendant transitions are active.
        self._open = {self._start} if rules else set()

    def styled_body(self) -> Element:
        """Return the body with `style` set on each element, skipping `display: none` subtrees."""
        matched_stages = []
        for element in self._tree.frame.values():
            matched_stages = self._reached_by(element, matched_stages)
            self._open.update(matched_stages)
        run_trampoline(self._style_children(self._tree.root, matched_stages))
        return self._tree.root

    def _style_children(self, parent: Element, parent_stages: list[_Stage]) -> Step:
        for child in parent.children:
            if isinstance(child, Element):
                matched_stages = (
                    self._reached_by(child, parent_stages) if self._open else []
                )
                child.style = _compute_style(child, matched_stages)
                if child.style.get("display") != "none":
                    new_stages = {
                        stage for stage in matched_stages if stage.descendants
                    } - self._open
                    self._open |= new_stages
                    yield self._style_children(child, matched_stages)
                    self._open -= new_stages

    def _reached_by(
        self, element: Element, parent_stages: list[_Stage]
    ) -> list[_Stage]:
        selectors = _get_simple_selectors(element)
        transitions = [stage.descendants for stage in self._open] + [
            stage.children for stage in parent_stages
        ]
        return [
            stage
            for required, stage in _candidate_transitions(transitions, selectors)
            if required <= selectors
        ]


def _candidate_transitions(
    transitions: list[Transitions], selectors: SimpleSelectors
) -> list[tuple[SimpleSelectors, _Stage]]:
    return [
        step
        for index in transitions
        for key in index.keys() & selectors
        for step in index[key].items()
    ]


def _compute_style(element: Element, matched_stages: list[_Stage]) -> dict[str, str]:
    tag, attributes = element.tag, element.attributes
    if tag in _NON_RENDERED_TAGS:
        return {"display": "none"}
    declarations = (
        _parse_declarations(attributes["style"]) if "style" in attributes else []
    )
    for stage in matched_stages:
        declarations += stage.declared.values()
    style = {
        declaration.name: declaration.value for declaration in sorted(declarations)
    }
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        style.setdefault("display", "none")
    return style
