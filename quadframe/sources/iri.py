"""Resolving relative IRI references against a base (RFC 3986, section 5.2)."""

from __future__ import annotations

import re

_PARTS = re.compile(r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)


def _split(ref: str):
    m = _PARTS.match(ref)
    scheme, authority, path, query, fragment = m.groups()
    has_auth = ref[len(scheme) + 1 if scheme else 0:].startswith("//")
    return scheme, authority if has_auth else None, path, query, fragment


def remove_dot_segments(path: str) -> str:
    out: list[str] = []
    while path:
        if path.startswith("../"):
            path = path[3:]
        elif path.startswith("./"):
            path = path[2:]
        elif path.startswith("/./"):
            path = path[2:]
        elif path == "/.":
            path = "/"
        elif path.startswith("/../"):
            path = path[3:]
            if out:
                out.pop()
        elif path == "/..":
            path = "/"
            if out:
                out.pop()
        elif path in (".", ".."):
            path = ""
        else:
            m = re.match(r"^/?[^/]*", path)
            out.append(m.group())
            path = path[m.end():]
    return "".join(out)


def _join(scheme, authority, path, query, fragment) -> str:
    s = ""
    if scheme is not None:
        s += scheme + ":"
    if authority is not None:
        s += "//" + authority
    s += path
    if query is not None:
        s += "?" + query
    if fragment is not None:
        s += "#" + fragment
    return s


def resolve(base: str, ref: str) -> str:
    """The target IRI of ``ref`` resolved against ``base``."""
    r_scheme, r_auth, r_path, r_query, r_frag = _split(ref)
    if r_scheme is not None:
        return _join(r_scheme, r_auth, remove_dot_segments(r_path), r_query, r_frag)
    b_scheme, b_auth, b_path, b_query, _ = _split(base)
    if r_auth is not None:
        return _join(b_scheme, r_auth, remove_dot_segments(r_path), r_query, r_frag)
    if r_path == "":
        return _join(b_scheme, b_auth, b_path, r_query if r_query is not None else b_query, r_frag)
    if r_path.startswith("/"):
        path = remove_dot_segments(r_path)
    else:
        if b_auth is not None and b_path == "":
            merged = "/" + r_path
        else:
            merged = b_path[: b_path.rfind("/") + 1] + r_path
        path = remove_dot_segments(merged)
    return _join(b_scheme, b_auth, path, r_query, r_frag)
