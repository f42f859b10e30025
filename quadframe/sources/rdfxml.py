"""RDF/XML documents to triples (a per-document helper run inside Spark tasks).

Built on the standard library's XML parser. Supports ``xml:base`` and
``xml:lang`` scoping, typed node elements, ``rdf:about``/``rdf:ID``/
``rdf:nodeID``, property attributes, ``rdf:resource``, ``rdf:datatype``,
``rdf:li``, ``rdf:parseType`` Resource, Literal and Collection, and statement
reification by ``rdf:ID`` on a property. Ill-formed XML or RDF raises
``ValueError``, so a bad document contributes nothing.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Callable
from xml.sax.saxutils import escape

from ..terms import RDF, RDF_FIRST, RDF_NIL, RDF_REST, RDF_TYPE
from .iri import resolve
from .turtle import Term, Triple

XML_NS = "http://www.w3.org/XML/1998/namespace"
_BASE = f"{{{XML_NS}}}base"
_LANG = f"{{{XML_NS}}}lang"
XML_LITERAL = RDF + "XMLLiteral"

# Attributes with a syntactic meaning in RDF/XML, never property attributes.
_SYNTAX_ATTRS = {RDF + n for n in ("about", "ID", "nodeID", "resource", "datatype", "parseType", "bagID", "aboutEach")}
# Names that node elements and property elements may not have.
_NOT_PROPERTIES = {RDF + n for n in ("Description", "RDF", "ID", "about", "parseType", "resource", "nodeID", "datatype",
                                     "bagID", "aboutEach", "aboutEachPrefix")}
_NOT_NODES = (_NOT_PROPERTIES - {RDF + "Description"}) | {RDF + "li"}
_NCNAME = re.compile(r"[^\W\d][\w.\-\u00b7]*\Z")


def _name(tag: str) -> str:
    if not tag.startswith("{"):
        raise ValueError(f"element or attribute {tag!r} has no namespace")
    ns, local = tag[1:].split("}", 1)
    return ns + local


class _ScopedTree(ET.TreeBuilder):
    """Builds the tree and notes the (prefix, namespace) pairs in force at each element."""

    def __init__(self):
        super().__init__()
        self.scopes: dict[ET.Element, tuple] = {}
        self.open: list[tuple] = [()]
        self.declared: tuple = ()

    def start_ns(self, prefix, uri):
        self.declared += ((prefix, uri),)

    def start(self, tag, attrs):
        e = super().start(tag, attrs)
        self.open.append(self.open[-1] + self.declared)
        self.scopes[e], self.declared = self.open[-1], ()
        return e

    def end(self, tag):
        self.open.pop()
        return super().end(tag)


def _text(text: str | None) -> str:
    return escape(text or "", {"\r": "&#xD;"})


def _canonical(e: ET.Element, scopes: dict[ET.Element, tuple]) -> str:
    """An element as canonical XML under its own prefixes, declared where they are used."""
    out: list[str] = []
    target = ET.C14NWriterTarget(out.append)

    def walk(x: ET.Element, known: int) -> None:
        for prefix, uri in scopes[x][known:]:
            target.start_ns(prefix, uri)
        target.start(x.tag, x.attrib)
        target.data(x.text or "")
        for c in x:
            walk(c, len(scopes[x]))
            target.data(c.tail or "")
        target.end(x.tag)

    walk(e, 0)
    return "".join(out)


class _Reader:
    def __init__(self, base: str, blank: Callable[[str], str], scopes: dict[ET.Element, tuple]):
        self.blank = blank
        self.scopes = scopes
        self.fresh = 0
        self.out: list[Triple] = []
        self.ids: set[str] = set()
        self.doc_base = base

    def new_blank(self) -> Term:
        self.fresh += 1
        return ("blank", self.blank(f"-{self.fresh}"), None, None)

    def attributes(self, e: ET.Element) -> dict[str, str]:
        """Attributes by full name; raises for those that RDF/XML forbids."""
        a = {_name(k): v for k, v in e.attrib.items() if not k.startswith(f"{{{XML_NS}}}")}
        if a.keys() & {RDF + n for n in ("aboutEach", "aboutEachPrefix", "bagID", "li", "Description", "RDF")}:
            raise ValueError("an attribute that RDF/XML does not allow")
        for name in ("ID", "nodeID"):
            if RDF + name in a and not _NCNAME.match(a[RDF + name]):
                raise ValueError(f"rdf:{name} {a[RDF + name]!r} is no name")
        return a

    def named(self, base: str, name: str) -> Term:
        """The IRI of an rdf:ID, which a document may use once."""
        iri = resolve(base, "#" + name)
        if iri in self.ids:
            raise ValueError(f"rdf:ID {name!r} occurs twice")
        self.ids.add(iri)
        return ("iri", iri, None, None)

    @staticmethod
    def no_text(e: ET.Element) -> None:
        if (e.text or "").strip() or any((c.tail or "").strip() for c in e):
            raise ValueError(f"text between the elements of {e.tag}")

    def emit(self, s: Term, p: str, o: Term) -> None:
        self.out.append((s, ("iri", p, None, None), o))

    def scope(self, e: ET.Element, base: str, lang: str | None) -> tuple[str, str | None]:
        if _BASE in e.attrib:
            base = resolve(base, e.attrib[_BASE])
        if _LANG in e.attrib:
            lang = e.attrib[_LANG] or None
        return base, lang

    def node(self, e: ET.Element, base: str, lang: str | None) -> Term:
        base, lang = self.scope(e, base, lang)
        a = self.attributes(e)
        if sum(RDF + n in a for n in ("about", "ID", "nodeID")) > 1:
            raise ValueError("a node element takes one of rdf:about, rdf:ID and rdf:nodeID")
        if a.keys() & {RDF + n for n in ("resource", "datatype", "parseType")}:
            raise ValueError("a node element takes no property syntax")
        self.no_text(e)
        if RDF + "about" in a:
            subject: Term = ("iri", resolve(base, a[RDF + "about"]), None, None)
        elif RDF + "ID" in a:
            subject = self.named(base, a[RDF + "ID"])
        elif RDF + "nodeID" in a:
            subject = ("blank", self.blank(a[RDF + "nodeID"]), None, None)
        else:
            subject = self.new_blank()
        tag = _name(e.tag)
        if tag in _NOT_NODES:
            raise ValueError(f"{tag} is no node element")
        if tag != RDF + "Description":
            self.emit(subject, RDF_TYPE, ("iri", tag, None, None))
        self.property_attributes(subject, a, base, lang)
        li = 0
        for child in e:
            li = self.property(subject, child, base, lang, li)
        return subject

    def property_attributes(self, subject: Term, attrs: dict[str, str], base: str, lang: str | None) -> None:
        for name, value in attrs.items():
            if name in _SYNTAX_ATTRS:
                continue
            if name == RDF_TYPE:
                self.emit(subject, RDF_TYPE, ("iri", resolve(base, value), None, None))
            else:
                self.emit(subject, name, ("literal", value, lang, None))

    def property(self, subject: Term, e: ET.Element, base: str, lang: str | None, li: int) -> int:
        base, lang = self.scope(e, base, lang)
        pred = _name(e.tag)
        if pred in _NOT_PROPERTIES:
            raise ValueError(f"{pred} is no property element")
        if pred == RDF + "li":
            li += 1
            pred = f"{RDF}_{li}"
        a = self.attributes(e)
        parse_type = a.get(RDF + "parseType")
        children = list(e)
        named = [k for k in ("resource", "nodeID", "datatype") if RDF + k in a]
        described = self._has_property_attrs(a)
        if len(named) > 1 or ((parse_type is not None or children) and (named or described)):
            raise ValueError(f"property {pred} has its value in more than one way")
        if described or named in (["resource"], ["nodeID"]):
            self.no_text(e)
        if parse_type == "Resource":
            self.no_text(e)
            obj = self.new_blank()
            inner = 0
            for c in children:
                inner = self.property(obj, c, base, lang, inner)
        elif parse_type is not None and parse_type != "Collection":
            # Any other parseType counts as Literal.
            text = _text(e.text) + "".join(_canonical(c, self.scopes) + _text(c.tail) for c in children)
            obj = ("literal", text, None, XML_LITERAL)
        elif parse_type == "Collection":
            self.no_text(e)
            items = [self.node(c, base, lang) for c in children]
            obj = ("iri", RDF_NIL, None, None)
            for item in reversed(items):
                cell = self.new_blank()
                self.emit(cell, RDF_FIRST, item)
                self.emit(cell, RDF_REST, obj)
                obj = cell
        elif children:
            self.no_text(e)
            if len(children) != 1:
                raise ValueError(f"property {pred} must hold exactly one node element")
            obj = self.node(children[0], base, lang)
        elif RDF + "resource" in a or RDF + "nodeID" in a or self._has_property_attrs(a):
            if RDF + "resource" in a:
                obj = ("iri", resolve(base, a[RDF + "resource"]), None, None)
            elif RDF + "nodeID" in a:
                obj = ("blank", self.blank(a[RDF + "nodeID"]), None, None)
            else:
                obj = self.new_blank()
            self.property_attributes(obj, a, base, lang)
        elif RDF + "datatype" in a:
            obj = ("literal", e.text or "", None, resolve(base, a[RDF + "datatype"]))
        else:
            obj = ("literal", e.text or "", lang, None)
        self.emit(subject, pred, obj)
        if RDF + "ID" in a:
            stmt = self.named(base, a[RDF + "ID"])
            self.emit(stmt, RDF_TYPE, ("iri", RDF + "Statement", None, None))
            self.emit(stmt, RDF + "subject", subject)
            self.emit(stmt, RDF + "predicate", ("iri", pred, None, None))
            self.emit(stmt, RDF + "object", obj)
        return li

    @staticmethod
    def _has_property_attrs(a: dict[str, str]) -> bool:
        return any(k not in _SYNTAX_ATTRS for k in a)


def parse_rdfxml(text: str, base: str, blank: Callable[[str], str] = lambda label: label) -> list[Triple]:
    """All triples of one document; generated blank labels start with '-'."""
    if text.startswith("\ufeff"):
        text = text[1:]
    tree = _ScopedTree()
    try:
        root = ET.fromstring(text, ET.XMLParser(target=tree))
    except ET.ParseError as exc:
        raise ValueError(f"not well-formed XML: {exc}") from exc
    reader = _Reader(base, blank, tree.scopes)
    base, lang = reader.scope(root, base, None)
    if _name(root.tag) == RDF + "RDF":
        reader.no_text(root)
        for child in root:
            reader.node(child, base, lang)
    else:
        reader.node(root, base, lang)
    return reader.out
