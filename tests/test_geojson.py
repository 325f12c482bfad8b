"""GeoJSON areas with several parts and holes, as single features and as collections."""

from __future__ import annotations

import json

from hubsight.sources.geojson import read_area_geojson

RING = [[0.1, 0.2], [4, 0.2], [4, 5], [0.1, 0.2]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 1]]


def _feature(code, kind, coordinates):
    return {"type": "Feature", "properties": {"other": 1, "lga_code": code, "area_sqkm": 2},
            "geometry": kind and {"type": kind, "coordinates": coordinates}}


def test_parts_holes_and_collections(spark, tmp_path):
    features = [_feature("h", "Polygon", [RING, HOLE]), _feature("p", "MultiPolygon", [[RING], [RING, HOLE]]),
                _feature("none", None, None), _feature("spot", "Point", [1, 2])]
    collection = {"type": "FeatureCollection", "features": features}
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, features)))
    (tmp_path / "collection.json").write_text(json.dumps(collection))
    (tmp_path / "pretty.json").write_text(json.dumps(collection, indent=2))
    for name in ("lines", "collection", "pretty"):
        rows = {r["lga_code"]: r for r in read_area_geojson(spark, f"{tmp_path}/{name}.json", pretty=name == "pretty").collect()}
        assert {c: (r["parts"], r["holes"], r["points"]) for c, r in rows.items()} == {"h": (1, 1, 8), "p": (2, 1, 12)}
        assert [[[list(p) for p in ring] for ring in part] for part in rows["p"]["outline"]] == [[RING], [RING, HOLE]]
        assert rows["h"]["area_sqkm"] == 2.0 and rows["h"]["lga_name"] is None
