"""A plain-Python reading of market documents, used only to check the Spark parser.

It walks each document with ElementTree and applies the parsing rules one
document at a time; the library does the same work with Spark's XML reader.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


class Rejected(Exception):
    pass


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _find(el, name):
    for x in el.iter():
        if x is not el and _local(x.tag) == name:
            return x
    return None


def _findall(el, name):
    return [x for x in el.iter() if x is not el and _local(x.tag) == name]


def _child(el, name):
    for x in el:
        if _local(x.tag) == name:
            return x
    return None


def _number(text):
    if text is None:
        raise Rejected("empty value")
    try:
        return float(text)
    except ValueError:
        raise Rejected("bad value")


def parse(body: str, dataset: str):
    """(rows, summary) for one document; rows is None when the document is rejected."""
    value_tag = "quantity" if dataset == "generation" else "price.amount"
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None, None
    rows = []
    series = _findall(root, "TimeSeries")
    without = 0
    points_total = 0
    try:
        for s_idx, ts in enumerate(series, 1):
            period = _find(ts, "Period")
            if period is None:
                without += 1
                continue
            start_el = _find(period, "start")
            res_el = _find(period, "resolution")
            if start_el is None or res_el is None:
                raise Rejected("missing start or resolution")
            psr_el = _find(ts, "psrType")
            psr = psr_el.text if psr_el is not None else "N/A"
            zone_el = _find(ts, "out_Domain.mRID")
            zone = zone_el.text if zone_el is not None else "Unknown"
            points = _findall(period, "Point")
            points_total += len(points)
            for p_idx, pt in enumerate(points, 1):
                pos_el = _child(pt, "position")
                if pos_el is None:
                    raise Rejected("point without position")
                val_el = _child(pt, value_tag)
                if val_el is None:
                    continue
                if pos_el.text is None or not INT_TEXT.match(pos_el.text):
                    raise Rejected("bad position")
                rows.append((s_idx, p_idx, zone, psr, start_el.text, res_el.text, int(pos_el.text), _number(val_el.text)))
    except Rejected:
        return None, None
    return rows, (len(series), without, points_total, len(rows))
