"""Planar and projected geometry as Spark column expressions.

Polygons are rings ``array<struct<x double, y double>>`` (closed: last point
equals the first).  All helpers use higher-order array functions
(``transform``, ``aggregate``, ``exists``), so they run in the JVM without
Python UDFs.

Projection: GDA94 geographic degrees to transverse Mercator metres with the
Krueger series (4th order in the third flattening n), on the GRS80 ellipsoid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the transverse Mercator zone used for all areas
# (zone 55: central meridian 147 E, scale 0.9996, false easting 500 km,
# false northing 10 000 km).
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
TM_LON0 = 147.0
TM_K0 = 0.9996
TM_FALSE_EASTING = 500000.0
TM_FALSE_NORTHING = 10000000.0

# Vertices of the polygon that stands for a search circle.
CIRCLE_VERTICES = 64

_N = GRS80_F / (2 - GRS80_F)
_E = math.sqrt(GRS80_F * (2 - GRS80_F))
_RECTIFYING_RADIUS = GRS80_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
# Krueger series coefficients: forward (alpha), inverse (beta), and
# conformal latitude to geodetic latitude (delta).
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
]
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
    4397 * _N ** 4 / 161280,
]
_DELTA = [
    2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3 + 116 * _N ** 4 / 45,
    7 * _N ** 2 / 3 - 8 * _N ** 3 / 5 - 227 * _N ** 4 / 45,
    56 * _N ** 3 / 15 - 136 * _N ** 4 / 35,
    4279 * _N ** 4 / 630,
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark SQL has no local variables; binding through a one-element
    ``transform`` keeps a value that is used many times from being copied
    into the expression tree at every use.
    """
    return F.transform(F.array(value), body)[0]


# ------------------------------------------------------------- projection

def tm_forward_point(lon, lat) -> Column:
    """struct(x, y): transverse Mercator easting and northing in metres of (lon, lat) degrees."""
    phi = F.radians(_col(lat))
    dlam = F.radians(_col(lon) - F.lit(TM_LON0))
    k = TM_K0 * _RECTIFYING_RADIUS

    def series(v):
        xi, eta = v["xi"], v["eta"]
        east, north = eta, xi
        for j, a in enumerate(_ALPHA, start=1):
            east = east + F.lit(a) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
            north = north + F.lit(a) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        return F.struct((F.lit(TM_FALSE_EASTING) + F.lit(k) * east).alias("x"),
                        (F.lit(TM_FALSE_NORTHING) + F.lit(k) * north).alias("y"))

    def angles(v):
        t = v["t"]
        return F.struct(F.atan2(t, F.cos(v["dlam"])).alias("xi"),
                        F.atanh(F.sin(v["dlam"]) / F.sqrt(F.lit(1.0) + t * t)).alias("eta"))

    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    return let(let(F.struct(t.alias("t"), dlam.alias("dlam")), angles), series)


def tm_forward(lon, lat) -> tuple[Column, Column]:
    """(easting, northing) in metres of geographic (lon, lat) in degrees."""
    p = tm_forward_point(lon, lat)
    return p["x"], p["y"]


def tm_inverse_point(x, y) -> Column:
    """struct(x = lon, y = lat) in degrees of transverse Mercator metres."""
    k = TM_K0 * _RECTIFYING_RADIUS

    def unseries(v):
        xi, eta = v["xi"], v["eta"]
        xi1, eta1 = xi, eta
        for j, b in enumerate(_BETA, start=1):
            xi1 = xi1 - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            eta1 = eta1 - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return F.struct(xi1.alias("xi1"), eta1.alias("eta1"))

    def latitude(v):
        chi = F.asin(F.sin(v["xi1"]) / F.cosh(v["eta1"]))
        lam = F.atan2(F.sinh(v["eta1"]), F.cos(v["xi1"]))
        return let(F.struct(chi.alias("chi"), lam.alias("lam")), lambda w: F.struct(
            (F.lit(TM_LON0) + F.degrees(w["lam"])).alias("x"),
            F.degrees(w["chi"] + sum((F.lit(d) * F.sin(2 * j * w["chi"]) for j, d in enumerate(_DELTA, start=1)),
                                     F.lit(0.0))).alias("y")))

    start = F.struct(((_col(y) - F.lit(TM_FALSE_NORTHING)) / F.lit(k)).alias("xi"),
                     ((_col(x) - F.lit(TM_FALSE_EASTING)) / F.lit(k)).alias("eta"))
    return let(let(start, unseries), latitude)


def tm_inverse(x, y) -> tuple[Column, Column]:
    """(lon, lat) in degrees of transverse Mercator (easting, northing) in metres."""
    p = tm_inverse_point(x, y)
    return p["x"], p["y"]


def project_ring(ring) -> Column:
    """Ring of lon/lat degrees -> ring of projected metres."""
    return F.transform(_col(ring), lambda p: tm_forward_point(p["x"], p["y"]))


# ---------------------------------------------------------------- polygons

def ring_centroid_point(ring) -> Column:
    """struct(x, y): area-weighted centroid of a ring.

    Shoelace sums are taken relative to the first vertex (for precision);
    orientation and repeated or collinear vertices do not change the result.
    A ring without area gives nulls.
    """
    ring = _col(ring)
    n = F.size(ring)

    def edge(i):
        return let(F.struct(F.element_at(ring, i + 1).alias("p"), F.element_at(ring, (i + 1) % n + 1).alias("q"),
                            ring[0].alias("o")), lambda v: let(F.struct(
            (v["p"]["x"] - v["o"]["x"]).alias("px"), (v["p"]["y"] - v["o"]["y"]).alias("py"),
            (v["q"]["x"] - v["o"]["x"]).alias("qx"), (v["q"]["y"] - v["o"]["y"]).alias("qy")),
            lambda w: let((w["px"] * w["qy"] - w["qx"] * w["py"]), lambda c: F.struct(
                c.alias("c"), ((w["px"] + w["qx"]) * c).alias("cx"), ((w["py"] + w["qy"]) * c).alias("cy")))))

    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(
        F.transform(F.sequence(F.lit(0), n - 1), edge), zero,
        lambda acc, e: F.struct((acc["c"] + e["c"]).alias("c"), (acc["cx"] + e["cx"]).alias("cx"),
                                (acc["cy"] + e["cy"]).alias("cy")),
        lambda acc: F.struct((ring[0]["x"] + F.try_divide(acc["cx"], 3.0 * acc["c"])).alias("x"),
                             (ring[0]["y"] + F.try_divide(acc["cy"], 3.0 * acc["c"])).alias("y")))


def ring_centroid(ring) -> tuple[Column, Column]:
    """(x, y) of the area-weighted centroid of a ring."""
    c = ring_centroid_point(ring)
    return c["x"], c["y"]


def distinct_points(ring) -> Column:
    return F.size(F.array_distinct(_col(ring)))


def regular_polygon(cx, cy, radius, vertices: int = CIRCLE_VERTICES) -> Column:
    """Closed ring of the regular polygon inscribed in a circle, first vertex due east."""
    step = 2 * math.pi / vertices
    return F.transform(F.sequence(F.lit(0), F.lit(vertices)), lambda k: F.struct(
        (_col(cx) + _col(radius) * F.cos(k * step)).alias("x"),
        (_col(cy) + _col(radius) * F.sin(k * step)).alias("y")))


def inside_regular_polygon(px, py, cx, cy, radius, vertices: int = CIRCLE_VERTICES,
                           tolerance: float = 1e-9) -> Column:
    """True when (px, py) lies in or on the inscribed regular polygon of the circle.

    The polygon is convex, so the binding edge is the one whose sector holds
    the point's direction: compare the projection on that edge's normal with
    the apothem r cos(pi / vertices).
    """
    step = 2 * math.pi / vertices

    def test(v):
        theta = F.atan2(v["dy"], v["dx"])
        theta = F.when(theta < 0, theta + 2 * math.pi).otherwise(theta)
        normal = (F.floor(theta / step) + 0.5) * step
        reach = v["dx"] * F.cos(normal) + v["dy"] * F.sin(normal)
        return reach <= v["r"] * math.cos(math.pi / vertices) + tolerance

    return let(F.struct((_col(px) - _col(cx)).alias("dx"), (_col(py) - _col(cy)).alias("dy"),
                        _col(radius).alias("r")), test)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_touch(p1, p2, q1, q2) -> Column:
    """True when closed segments p1-p2 and q1-q2 share a point."""
    o1 = _orient(p1["x"], p1["y"], p2["x"], p2["y"], q1["x"], q1["y"])
    o2 = _orient(p1["x"], p1["y"], p2["x"], p2["y"], q2["x"], q2["y"])
    o3 = _orient(q1["x"], q1["y"], q2["x"], q2["y"], p1["x"], p1["y"])
    o4 = _orient(q1["x"], q1["y"], q2["x"], q2["y"], p2["x"], p2["y"])
    boxes = ((F.least(p1["x"], p2["x"]) <= F.greatest(q1["x"], q2["x"]))
             & (F.least(q1["x"], q2["x"]) <= F.greatest(p1["x"], p2["x"]))
             & (F.least(p1["y"], p2["y"]) <= F.greatest(q1["y"], q2["y"]))
             & (F.least(q1["y"], q2["y"]) <= F.greatest(p1["y"], p2["y"])))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def edges(ring) -> Column:
    """Array of (a, b) edges of a closed ring."""
    ring = _col(ring)
    return F.transform(F.sequence(F.lit(1), F.size(ring) - 1),
                       lambda i: F.struct(F.element_at(ring, i).alias("a"), F.element_at(ring, i + 1).alias("b")))


def point_in_ring(px, py, ring_edges) -> Column:
    """Ray-casting test of a point against a ring given by its edges (boundary undefined)."""
    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return straddles & (px < x_at)
    return F.size(F.filter(ring_edges, crosses)) % 2 == 1


def rings_share_point(ring_a, ring_b) -> Column:
    """True when two simple polygons (closed rings) overlap or touch.

    They share a point when an edge of one meets an edge of the other, or a
    vertex of one lies inside the other (containment).  Rings and edge lists
    are bound once so the nested array scans do not rebuild them.
    """
    def test(v):
        def inner(w):
            cross = F.exists(w["ea"], lambda e: F.exists(
                w["eb"], lambda g: segments_touch(e["a"], e["b"], g["a"], g["b"])))
            a_in_b = F.exists(v["a"], lambda p: point_in_ring(p["x"], p["y"], w["eb"]))
            b_in_a = F.exists(v["b"], lambda p: point_in_ring(p["x"], p["y"], w["ea"]))
            return cross | a_in_b | b_in_a
        return let(F.struct(edges(v["a"]).alias("ea"), edges(v["b"]).alias("eb")), inner)

    return let(F.struct(_col(ring_a).alias("a"), _col(ring_b).alias("b")), test)


def shortest_decimal(v) -> Column:
    """Decimal text of a double that reads back to the same value, without exponent.

    Spark writes the shortest digits of a double, switching to exponent form
    outside 1e-3 .. 1e7; those are expanded here, and a trailing ".0" of an
    integral value is dropped ("145.0" -> "145").
    """
    s = _col(v).cast("string")
    pat = r"^(-?)(\d)(?:\.(\d+))?E(-?)(\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, pat, 5).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), exp - 1), digits)
    int_len = exp + 1
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len - F.length(digits), F.lit(0))))
    split = F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + 1))
    large = F.concat(sign, F.when(F.length(digits) <= int_len, padded).otherwise(split))
    return (F.when(~s.contains("E"), F.regexp_replace(s, r"\.0$", ""))
            .when(F.regexp_extract(s, pat, 4) == "-", small)
            .otherwise(large))


def ring_wkt(ring) -> Column:
    """'POLYGON ((x y, x y, ...))' of a ring in stored order; null for a null ring."""
    ring = _col(ring)
    points = F.transform(ring, lambda p: F.concat(shortest_decimal(p["x"]), F.lit(" "), shortest_decimal(p["y"])))
    return F.when(ring.isNotNull(), F.concat(F.lit("POLYGON (("), F.array_join(points, ", "), F.lit("))")))
