"""Turtle 1.1 documents to triples (a per-document helper run inside Spark tasks).

Covers the whole Turtle grammar: ``@prefix``/``PREFIX``, ``@base``/``BASE``
and relative IRIs, prefixed names with escapes, ``a``, predicate and object
lists, blank node property lists, collections, short and long strings with
escapes, language tags and datatypes, and numeric and Boolean shorthand. Any
syntax error raises ``ValueError``, so a bad document contributes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from ..terms import RDF_FIRST, RDF_NIL, RDF_REST, RDF_TYPE, XSD_BOOLEAN, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER
from .iri import resolve

Term = tuple[str, str, str | None, str | None]  # kind, value, lang, datatype
Triple = tuple[Term, Term, Term]

_BASE_CHARS = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d"
    "\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_U = _BASE_CHARS + "_"
_CHARS = _U + r"\-0-9\u00b7\u0300-\u036f\u203f-\u2040"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PREFIX = f"[{_BASE_CHARS}](?:[{_CHARS}.]*[{_CHARS}])?"
_LOCAL = f"(?:[{_U}:0-9]|{_PLX})(?:(?:[{_CHARS}.:]|{_PLX})*(?:[{_CHARS}:]|{_PLX}))?"
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_ECHAR = r"\\[tbnrf\"'\\]"

_TOKENS = [
    ("WS", r"(?:[ \t\r\n]+|#[^\r\n]*)+"),
    ("IRI", r"<(?:[^\x00-\x20<>\"{}|^`\\]|" + _UCHAR + r")*>"),
    ("LONG2", r'"""(?:(?:"|"")?(?:[^"\\]|' + _ECHAR + "|" + _UCHAR + r"))*" + '"""'),
    ("LONG1", r"'''(?:(?:'|'')?(?:[^'\\]|" + _ECHAR + "|" + _UCHAR + r"))*'''"),
    ("STR2", r'"(?:[^"\\\n\r]|' + _ECHAR + "|" + _UCHAR + r')*"'),
    ("STR1", r"'(?:[^'\\\n\r]|" + _ECHAR + "|" + _UCHAR + r")*'"),
    ("BNODE", f"_:[{_U}0-9](?:[{_CHARS}.]*[{_CHARS}])?"),
    ("LANG", r"@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"),
    ("DOUBLE", r"[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+)"),
    ("DECIMAL", r"[+-]?[0-9]*\.[0-9]+"),
    ("INTEGER", r"[+-]?[0-9]+"),
    ("PNAME", f"(?:{_PREFIX})?:(?:{_LOCAL})?"),
    ("HATS", r"\^\^"),
    ("PUNCT", r"[\[\]();,.]"),
    ("WORD", r"[A-Za-z]+"),
]
_LEXER = re.compile("|".join(f"(?P<{n}>{p})" for n, p in _TOKENS))
_ESC = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.S)
# String escapes of Turtle (the same set as N-Triples).
_ECHARS = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _unescape(text: str) -> str:
    def one(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            code = int(m.group(1) or m.group(2), 16)
            if 0xD800 <= code <= 0xDFFF or code > 0x10FFFF:
                raise ValueError(f"escape {m.group()} names no character")
            return chr(code)
        if m.group(3) in _ECHARS:
            return _ECHARS[m.group(3)]
        raise ValueError(f"bad escape \\{m.group(3)}")

    return _ESC.sub(one, text)


def tokenize(text: str) -> Iterator[tuple[str, str]]:
    pos = 0
    while pos < len(text):
        m = _LEXER.match(text, pos)
        if not m:
            raise ValueError(f"unexpected text at offset {pos}: {text[pos:pos + 20]!r}")
        pos = m.end()
        if m.lastgroup != "WS":
            yield m.lastgroup, m.group()
    yield "EOF", ""


class _Parser:
    def __init__(self, text: str, base: str, blank: Callable[[str], str]):
        self.tokens = list(tokenize(text))
        self.i = 0
        self.base = base
        self.prefixes: dict[str, str] = {}
        self.blank = blank
        self.fresh = 0
        self.out: list[Triple] = []

    # token helpers
    def peek(self) -> tuple[str, str]:
        return self.tokens[self.i]

    def next(self) -> tuple[str, str]:
        t = self.tokens[self.i]
        self.i += 1
        return t

    def expect(self, value: str) -> None:
        kind, v = self.next()
        if v != value:
            raise ValueError(f"expected {value!r}, found {v!r}")

    def new_blank(self) -> Term:
        self.fresh += 1
        return ("blank", self.blank(f"-{self.fresh}"), None, None)

    # grammar
    def document(self) -> list[Triple]:
        while self.peek()[0] != "EOF":
            self.statement()
        return self.out

    def statement(self) -> None:
        kind, v = self.peek()
        if kind == "LANG" and v in ("@prefix", "@base"):
            self.next()
            self.directive(v[1:], sparql=False)
        elif kind == "WORD" and v.upper() in ("PREFIX", "BASE"):
            self.next()
            self.directive(v.lower(), sparql=True)
        else:
            self.triples()
            self.expect(".")

    def directive(self, which: str, sparql: bool) -> None:
        if which == "prefix":
            kind, name = self.next()
            if kind != "PNAME" or not name.endswith(":") or name.count(":") != 1:
                raise ValueError(f"bad prefix name {name!r}")
            self.prefixes[name[:-1]] = self.iri_token()
        else:
            self.base = self.iri_token()
        if not sparql:
            self.expect(".")

    def iri_token(self) -> str:
        kind, v = self.next()
        if kind != "IRI":
            raise ValueError(f"expected an IRI, found {v!r}")
        return resolve(self.base, _unescape(v[1:-1]))

    def triples(self) -> None:
        kind, v = self.peek()
        if v == "[":
            before = len(self.out)
            subject = self.blank_property_list()
            # Only brackets that say something may stand alone.
            if self.peek()[1] != "." or len(self.out) == before:
                self.predicate_object_list(subject)
        else:
            subject = self.subject()
            self.predicate_object_list(subject)

    def subject(self) -> Term:
        kind, v = self.peek()
        if kind in ("IRI", "PNAME"):
            return ("iri", self.iri(), None, None)
        if kind == "BNODE":
            self.next()
            return ("blank", self.blank(v[2:]), None, None)
        if v == "(":
            return self.collection()
        raise ValueError(f"bad subject {v!r}")

    def iri(self) -> str:
        kind, v = self.next()
        if kind == "IRI":
            return resolve(self.base, _unescape(v[1:-1]))
        if kind == "PNAME":
            prefix, local = v.split(":", 1)
            if prefix not in self.prefixes:
                raise ValueError(f"undeclared prefix {prefix!r}")
            return self.prefixes[prefix] + re.sub(r"\\(.)", r"\1", local)
        raise ValueError(f"expected an IRI, found {v!r}")

    def predicate_object_list(self, subject: Term) -> None:
        while True:
            verb = self.verb()
            self.object_list(subject, verb)
            if self.peek()[1] != ";":
                return
            while self.peek()[1] == ";":
                self.next()
            if self.peek()[1] in (".", "]", ""):
                return

    def verb(self) -> Term:
        kind, v = self.peek()
        if kind == "WORD" and v == "a":
            self.next()
            return ("iri", RDF_TYPE, None, None)
        return ("iri", self.iri(), None, None)

    def object_list(self, subject: Term, verb: Term) -> None:
        self.out.append((subject, verb, self.object()))
        while self.peek()[1] == ",":
            self.next()
            self.out.append((subject, verb, self.object()))

    def object(self) -> Term:
        kind, v = self.peek()
        if kind in ("IRI", "PNAME"):
            return ("iri", self.iri(), None, None)
        if kind == "BNODE":
            self.next()
            return ("blank", self.blank(v[2:]), None, None)
        if v == "[":
            return self.blank_property_list()
        if v == "(":
            return self.collection()
        return self.literal()

    def literal(self) -> Term:
        kind, v = self.next()
        if kind in ("LONG2", "LONG1"):
            text = _unescape(v[3:-3])
        elif kind in ("STR2", "STR1"):
            text = _unescape(v[1:-1])
        elif kind == "INTEGER":
            return ("literal", v, None, XSD_INTEGER)
        elif kind == "DECIMAL":
            return ("literal", v, None, XSD_DECIMAL)
        elif kind == "DOUBLE":
            return ("literal", v, None, XSD_DOUBLE)
        elif kind == "WORD" and v in ("true", "false"):
            return ("literal", v, None, XSD_BOOLEAN)
        else:
            raise ValueError(f"bad object {v!r}")
        nk, nv = self.peek()
        if nk == "LANG":
            self.next()
            return ("literal", text, nv[1:], None)
        if nk == "HATS":
            self.next()
            return ("literal", text, None, self.iri())
        return ("literal", text, None, None)

    def blank_property_list(self) -> Term:
        self.expect("[")
        node = self.new_blank()
        if self.peek()[1] != "]":
            self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self) -> Term:
        self.expect("(")
        items: list[Term] = []
        while self.peek()[1] != ")":
            if self.peek()[0] == "EOF":
                raise ValueError("unclosed collection")
            items.append(self.object())
        self.next()
        if not items:
            return ("iri", RDF_NIL, None, None)
        head = node = self.new_blank()
        for k, item in enumerate(items):
            self.out.append((node, ("iri", RDF_FIRST, None, None), item))
            nxt = self.new_blank() if k + 1 < len(items) else ("iri", RDF_NIL, None, None)
            self.out.append((node, ("iri", RDF_REST, None, None), nxt))
            node = nxt
        return head


def parse_turtle(text: str, base: str, blank: Callable[[str], str] = lambda label: label) -> list[Triple]:
    """All triples of one document. ``blank`` maps a label to its stored form;
    generated nodes get labels starting with '-', which written labels cannot."""
    if text.startswith("\ufeff"):
        text = text[1:]
    return _Parser(text, base, blank).document()
