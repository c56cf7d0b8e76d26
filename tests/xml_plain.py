"""A plain-Python statement of the archive and XML rules, used to check the Spark jobs.

It walks each archive with ``tarfile`` member by member and parses each document with
``xml.etree``, one at a time on the test machine; the Spark jobs must give the same rows.
"""

from __future__ import annotations

import io
import tarfile
import xml.etree.ElementTree as ET

from fiscalflow.fieldmap import AMOUNTS, HEADER_LEAVES


def members(content: bytes):
    """``(name, text)`` of every complete regular ``.xml`` member, and whether it was cut."""
    out, cut = [], False
    tf = tarfile.open(fileobj=io.BytesIO(content), mode="r:")
    last_end = 0
    for info in tf:
        if info.offset_data + info.size > len(content):
            cut = True
            break
        last_end = tf.offset
        if info.isreg():
            data = content[info.offset_data:info.offset_data + info.size]
            out.append((info.name, data))
    else:
        cut = content[tf.offset:tf.offset + 1024] != bytes(1024)
    del last_end
    return out, cut


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _child(elem, name):
    found = None
    if elem is None:
        return None
    for c in elem:
        if _local(c.tag) == name:
            found = c
    return found


def _leaf(elem, path: list[str]):
    for name in path[:-1]:
        elem = _child(elem, name)
        if elem is None:
            return None
    leaf = _child(elem, path[-1])
    if leaf is None:
        return None
    return leaf.text if leaf.text is not None else ""


def parse(text: str | None):
    """``(reason, nsu, leaves)``: reason is None, 'malformed' or 'no_key'."""
    if text is None:
        return "malformed", None, None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return "malformed", None, None
    nsu = root.attrib.get("NSU")
    if nsu is None or not nsu.isascii() or not nsu.isdigit() or int(nsu) >= 2**63:
        return "no_key", None, None
    inf = _child(_child(_child(root, "NF3eProc"), "NF3e"), "infNF3e")
    leaves = []
    for group, names in HEADER_LEAVES:
        for n in names:
            leaves.append(_leaf(inf, [group, n]))
    for a in AMOUNTS:
        leaves.append(_leaf(inf, ["total", *a.path.split(".")]))
    return None, int(nsu), tuple(leaves)
