"""URL helpers.

``resolve`` implements reference resolution from RFC 3986, section 5.2, used
inside the page and card tasks. ``host_of`` and ``normalized_url`` are Spark
column expressions, so reports that only need a host or a normalised key stay
in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The generic URI splitting expression of RFC 3986, appendix B.
_URI_PARTS = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?", re.S)


def _split(uri: str):
    m = _URI_PARTS.match(uri)
    return m.group(2), m.group(4), m.group(5), m.group(7), m.group(9)


def _remove_dot_segments(path: str) -> str:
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
            start = 1 if path.startswith("/") else 0
            cut = path.find("/", start)
            if cut < 0:
                cut = len(path)
            out.append(path[:cut])
            path = path[cut:]
    return "".join(out)


def _merge(base_authority, base_path: str, ref_path: str) -> str:
    if base_authority is not None and base_path == "":
        return "/" + ref_path
    cut = base_path.rfind("/")
    return base_path[: cut + 1] + ref_path


def _recompose(scheme, authority, path, query, fragment) -> str:
    out = ""
    if scheme is not None:
        out += scheme + ":"
    if authority is not None:
        out += "//" + authority
    out += path
    if query is not None:
        out += "?" + query
    if fragment is not None:
        out += "#" + fragment
    return out


def is_absolute(uri) -> bool:
    return uri is not None and _split(uri)[0] is not None


def resolve(base, ref):
    """Resolve ``ref`` against the absolute URI ``base``; None if base is not absolute."""
    if ref is None or not is_absolute(base):
        return None
    b_scheme, b_auth, b_path, b_query, _ = _split(base)
    r_scheme, r_auth, r_path, r_query, r_frag = _split(ref)
    if r_scheme is not None:
        t = (r_scheme, r_auth, _remove_dot_segments(r_path), r_query)
    elif r_auth is not None:
        t = (b_scheme, r_auth, _remove_dot_segments(r_path), r_query)
    elif r_path == "":
        t = (b_scheme, b_auth, b_path, r_query if r_query is not None else b_query)
    elif r_path.startswith("/"):
        t = (b_scheme, b_auth, _remove_dot_segments(r_path), r_query)
    else:
        t = (b_scheme, b_auth, _remove_dot_segments(_merge(b_auth, b_path, r_path)), r_query)
    return _recompose(*t, r_frag)


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Lower-cased host of an absolute URL with a ``//`` authority, else null."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), _lower_ascii(host))


def normalized_url(url: Column) -> Column:
    """URL without query and fragment, scheme and host lower-cased, one trailing '/' removed."""
    no_tail = F.regexp_replace(url, r"[?#].*$", "")
    scheme_host = F.regexp_extract(no_tail, r"^((?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/]*)", 1)
    rest = F.substring(no_tail, F.length(scheme_host) + 1, 1 << 30)
    rest = F.regexp_replace(rest, r"/$", "")
    return F.concat(_lower_ascii(scheme_host), rest)
