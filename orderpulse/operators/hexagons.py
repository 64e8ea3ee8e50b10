"""A global hexagonal grid with H3 geometry, implemented as Spark expressions.

A gnomonic projection maps the globe onto the 20 faces of an icosahedron. Each face has a triangular lattice
whose density grows 7-fold per resolution, and positions snap to the nearest lattice point. That point is expressed
as integer barycentric weights on the face's vertices, so both sides of an edge resolve to the same cell.

A cell is identified by its centre. Passing that centre to an H3 library gives the cell's H3 index.
"""

import cmath
import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.columns import with_columns_no_inline

MAX_RESOLUTION = 10

# Grid orientation in radians: the centre of the first face, and the bearing from there to a vertex.
_FACE_LAT = 0.803582649718989942
_FACE_LON = 1.248397419617396099
_CORNER_BEARING = 5.619958268523939882

_ROTATION_120_DEG = cmath.exp(2j * math.pi / 3)
_ROTATION_60_DEG = cmath.exp(1j * math.pi / 3)


def with_hexagon(
    points_df: DataFrame, lat_col: str, lon_col: str, resolution: int
) -> DataFrame:
    """Add each point's cell ID (``hex_id``) and cell centre (``hex_lat``, ``hex_lon``) to 6 decimal places."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"the resolution must be between 0 and {MAX_RESOLUTION}")
    vertices = _icosahedron_vertices()
    faces, opposite_vertices = _icosahedron_faces(vertices)
    # Positions of a face's vertices in its lattice. Odd resolutions are rotated relative to even ones.
    first_vertex = (
        2 * 7 ** (resolution // 2) * (3 - _ROTATION_60_DEG) ** (resolution % 2)
    )
    lattice_vertices = [first_vertex * _ROTATION_120_DEG**k for k in range(3)]

    result_df = points_df
    for step in (
        _unit_vector(lat_col, lon_col),
        {
            "_facing": f"array({', '.join(_dot_product_sql(vertices[face].sum(axis=0), '_x _y _z') for face in faces)})"
        },
        {"_face": "int(array_position(_facing, array_max(_facing))) - 1"},
        _face_coordinates(vertices, faces),
        _lattice_coordinates(lattice_vertices),
        _nearest_lattice_point(),
        _barycentric_weights(lattice_vertices),
        _remap_to_adjacent_face(faces, opposite_vertices),
        _centre_vector(vertices),
        {
            "_lat": "bigint(rint(1e6D * degrees(atan2(_z, hypot(_x, _y)))))",
            "_lon": "bigint(rint(1e6D * degrees(atan2(_y, _x))))",
        },
    ):
        result_df = with_columns_no_inline(
            result_df, **{name: F.expr(sql) for name, sql in step.items()}
        )
    return result_df.selectExpr(
        *points_df.columns,
        "(_lat + 90000000) * 1000000000 + (_lon + 180000000) AS hex_id",
        "_lat / 1e6D AS hex_lat",
        "_lon / 1e6D AS hex_lon",
    )


def _icosahedron_vertices() -> np.ndarray:
    """Return the 12 vertices as unit vectors: those of the first face, their reflections, and the antipodes."""
    up = np.array(
        [
            *(math.cos(_FACE_LAT) * trig(_FACE_LON) for trig in (math.cos, math.sin)),
            math.sin(_FACE_LAT),
        ]
    )
    east = np.array([-math.sin(_FACE_LON), math.cos(_FACE_LON), 0])
    bearings = _CORNER_BEARING - 2 * math.pi / 3 * np.arange(3)[:, None]
    face = _normalize(
        up
        + (3 - math.sqrt(5))
        * (np.cos(bearings) * np.cross(up, east) + np.sin(bearings) * east)
    )
    edge_normals = _normalize(
        np.cross(np.roll(face, 1, axis=0), np.roll(face, 2, axis=0))
    )
    reflected = (
        face - 2 * (face * edge_normals).sum(axis=1, keepdims=True) * edge_normals
    )
    return np.vstack([face, reflected, -face, -reflected])


def _icosahedron_faces(vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each face's vertex indices (counterclockwise) and, per vertex, the vertex across the opposite edge."""
    adjacency = np.isclose(vertices @ vertices.T, 1 / math.sqrt(5))
    faces = [
        (a, b, c)
        for a, b, c in itertools.permutations(range(12), 3)
        if a < min(b, c)
        and adjacency[[a, b, c], [b, c, a]].all()
        and np.linalg.det(vertices[[a, b, c]]) > 0
    ]
    opposite_vertices = [
        [
            np.flatnonzero(adjacency[face[k - 1]] & adjacency[face[k - 2]]).sum()
            - face[k]
            for k in range(3)
        ]
        for face in faces
    ]
    return np.array(faces), np.array(opposite_vertices)


def _unit_vector(lat_col: str, lon_col: str) -> dict[str, str]:
    return {
        "_x": f"cos(radians({lat_col})) * cos(radians({lon_col}))",
        "_y": f"cos(radians({lat_col})) * sin(radians({lon_col}))",
        "_z": f"sin(radians({lat_col}))",
    }


def _face_coordinates(vertices: np.ndarray, faces: np.ndarray) -> dict[str, str]:
    """Express the point as a linear combination of its face's vertices, with weights ``_w0``, ``_w1``, ``_w2``."""
    inverse = np.linalg.inv(vertices[faces])
    return {
        f"_w{k}": " + ".join(
            f"{_array_lookup_sql(inverse[:, i, k], '_face')} * _{axis}"
            for i, axis in enumerate("xyz")
        )
        for k in range(3)
    }


def _lattice_coordinates(lattice_vertices: list[complex]) -> dict[str, str]:
    """Convert the projected point to axial coordinates ``_q`` and ``_r``, whose axes are 60 degrees apart."""
    r = np.imag(lattice_vertices) / _ROTATION_60_DEG.imag
    q = np.real(lattice_vertices) - r / 2
    return {
        name: f"{_dot_product_sql(coords, '_w0 _w1 _w2')} / (_w0 + _w1 + _w2)"
        for name, coords in (("_q", q), ("_r", r))
    }


def _nearest_lattice_point() -> dict[str, str]:
    """Apply cube rounding: of q, r and q + r, use the two with the smallest rounding error."""
    q_error, r_error, sum_error = (
        f"abs(rint({value}) - ({value}))" for value in ("_q", "_r", "_q + _r")
    )
    return {
        "_q": f"IF({q_error} > {r_error} AND {q_error} > {sum_error}, rint(_q + _r) - rint(_r), rint(_q))",
        "_r": f"IF({r_error} >= {q_error} AND {r_error} > {sum_error}, rint(_q + _r) - rint(_q), rint(_r))",
    }


def _barycentric_weights(lattice_vertices: list[complex]) -> dict[str, str]:
    weights = {}
    for k, vertex in enumerate(lattice_vertices):
        coefficients = np.rint([2 * vertex.real, 2 * (vertex / _ROTATION_60_DEG).real])
        weights[f"_w{k}"] = (
            f"{round(abs(vertex) ** 2)}L + bigint({_dot_product_sql(coefficients, '_q _r')})"
        )
    return weights


def _remap_to_adjacent_face(
    faces: np.ndarray, opposite_vertices: np.ndarray
) -> dict[str, str]:
    """Remap a centre that lies on an adjacent face, indicated by a negative weight, to that face's vertices."""
    exprs = {}
    for k in range(3):
        exprs[f"_corner{k}"] = (
            f"IF(_w{k} < 0, {_array_lookup_sql(opposite_vertices[:, k], '_face')}, {_array_lookup_sql(faces[:, k], '_face')})"
        )
        exprs[f"_w{k}"] = f"IF(_w{k} < 0, -_w{k}, _w{k} + least(_w0, _w1, _w2, 0))"
    return exprs


def _centre_vector(vertices: np.ndarray) -> dict[str, str]:
    """Compute the cell centre in fixed-point arithmetic so that vertex order cannot affect rounding."""
    scaled_vertices = np.rint(vertices * 2**30).astype(np.int64)
    return {
        f"_{axis}": " + ".join(
            f"_w{k} * {_array_lookup_sql(scaled_vertices[:, i], f'_corner{k}')}"
            for k in range(3)
        )
        for i, axis in enumerate("xyz")
    }


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _dot_product_sql(coefficients: np.ndarray, columns: str) -> str:
    return f"({' + '.join(f'{float(coef)}D * {name}' for coef, name in zip(coefficients, columns.split()))})"


def _array_lookup_sql(values: np.ndarray, index_col: str) -> str:
    suffix = "D" if values.dtype.kind == "f" else ""
    return f"array({', '.join(f'{value}{suffix}' for value in values.tolist())})[{index_col}]"
