"""Distances between points given in degrees (WGS-84).

``geodesic_km`` solves Vincenty's inverse problem on the WGS-84 ellipsoid
(T. Vincenty, Survey Review 23(176), 1975) with Spark's built-in functions:
the iteration on the longitude difference is an ``aggregate`` over a short
sequence whose accumulator carries the terms the final formula needs, so the
expression tree stays linear in size and runs inside the JVM.

``haversine_km`` is the spherical distance. It is only used to prune
candidates: the ellipsoidal distance of any pair lies within -0.56% and
+0.46% of its spherical distance on the mean radius, because the radii of
curvature of WGS-84 lie within those bounds of that radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions._cols import ColumnOrName, col

# WGS-84 semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)
# IUGG mean Earth radius in km, for the spherical distance.
MEAN_RADIUS_KM = 6371.0088
# Largest ratio between the spherical and ellipsoidal distance of one pair,
# rounded up; a site farther than this factor times the spherical minimum
# cannot be the nearest.
PRUNE_FACTOR = 1.02

_INF = float("inf")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def haversine_km(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    radius_km: float = MEAN_RADIUS_KM,
) -> Column:
    """Great-circle distance on a sphere of ``radius_km``."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2) - col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(capped))


def earth_centred_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """The point on the ellipsoid in space, in km from the Earth's centre."""
    p, q = F.radians(col(lat)), F.radians(col(lon))
    flat = (1 - WGS84_F) ** 2
    normal = F.lit(WGS84_A_KM) / F.sqrt(1 - (1 - flat) * F.sin(p) * F.sin(p))
    return normal * F.cos(p) * F.cos(q), normal * F.cos(p) * F.sin(q), normal * flat * F.sin(p)


def _reduced_latitude_terms(lat: Column) -> tuple[Column, Column]:
    tan_u = F.lit(1 - WGS84_F) * F.tan(F.radians(lat))
    cos_u = F.lit(1.0) / F.sqrt(F.lit(1.0) + tan_u * tan_u)
    return tan_u * cos_u, cos_u


def geodesic_km(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    max_iterations: int = 20,
    tolerance: float = 1e-12,
) -> Column:
    """Ellipsoidal distance in km between (lat1, lon1) and (lat2, lon2).

    NULL when a coordinate is NULL or not finite, when a latitude lies beyond
    plus or minus 90 degrees, or when the iteration has not settled after
    ``max_iterations`` steps (nearly antipodal points).
    """
    lat1, lon1, lat2, lon2 = (col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    f = F.lit(WGS84_F)
    one = F.lit(1.0)
    zero = F.lit(0.0)

    dlon = F.radians(lon2 - lon1)
    big_l = F.atan2(F.sin(dlon), F.cos(dlon))
    sin_u1, cos_u1 = _reduced_latitude_terms(lat1)
    sin_u2, cos_u2 = _reduced_latitude_terms(lat2)

    start = F.struct(
        big_l.alias("big_l"),
        sin_u1.alias("sin_u1"),
        cos_u1.alias("cos_u1"),
        sin_u2.alias("sin_u2"),
        cos_u2.alias("cos_u2"),
        big_l.alias("lam"),
        (big_l + one).alias("prev"),
        zero.alias("sin_s"),
        one.alias("cos_s"),
        zero.alias("sigma"),
        one.alias("cos2_a"),
        zero.alias("cos_2sm"),
    )

    def step(acc: Column, _i: Column) -> Column:
        sin_l, cos_l = F.sin(acc.lam), F.cos(acc.lam)
        t1 = acc.cos_u2 * sin_l
        t2 = acc.cos_u1 * acc.sin_u2 - acc.sin_u1 * acc.cos_u2 * cos_l
        sin_s = F.sqrt(t1 * t1 + t2 * t2)
        cos_s = acc.sin_u1 * acc.sin_u2 + acc.cos_u1 * acc.cos_u2 * cos_l
        sigma = F.atan2(sin_s, cos_s)
        # Coincident points: sin(sigma) = 0; lines along the equator: cos2(alpha) = 0.
        sin_a = F.coalesce(F.try_divide(acc.cos_u1 * acc.cos_u2 * sin_l, sin_s), zero)
        cos2_a = one - sin_a * sin_a
        cos_2sm = F.coalesce(cos_s - F.try_divide(2 * acc.sin_u1 * acc.sin_u2, cos2_a), zero)
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        lam = acc.big_l + (one - c) * f * sin_a * (
            sigma + c * sin_s * (cos_2sm + c * cos_s * (2 * cos_2sm * cos_2sm - 1))
        )
        moved = F.struct(
            acc.big_l.alias("big_l"),
            acc.sin_u1.alias("sin_u1"),
            acc.cos_u1.alias("cos_u1"),
            acc.sin_u2.alias("sin_u2"),
            acc.cos_u2.alias("cos_u2"),
            lam.alias("lam"),
            acc.lam.alias("prev"),
            sin_s.alias("sin_s"),
            cos_s.alias("cos_s"),
            sigma.alias("sigma"),
            cos2_a.alias("cos2_a"),
            cos_2sm.alias("cos_2sm"),
        )
        settled = F.abs(acc.lam - acc.prev) <= tolerance
        return F.when(settled, acc).otherwise(moved)

    def finish(acc: Column) -> Column:
        u2 = acc.cos2_a * F.lit((WGS84_A_KM**2 - WGS84_B_KM**2) / WGS84_B_KM**2)
        big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        c2 = acc.cos_2sm * acc.cos_2sm
        d_sigma = big_b * acc.sin_s * (
            acc.cos_2sm
            + big_b
            / 4
            * (
                acc.cos_s * (2 * c2 - 1)
                - big_b / 6 * acc.cos_2sm * (4 * acc.sin_s * acc.sin_s - 3) * (4 * c2 - 3)
            )
        )
        distance = F.lit(WGS84_B_KM) * big_a * (acc.sigma - d_sigma)
        return F.when(F.abs(acc.lam - acc.prev) <= tolerance, distance)

    valid = (
        _finite(lat1)
        & _finite(lon1)
        & _finite(lat2)
        & _finite(lon2)
        & (F.abs(lat1) <= 90)
        & (F.abs(lat2) <= 90)
    )
    steps = F.sequence(F.lit(1), F.lit(max_iterations))
    return F.when(valid, F.aggregate(steps, start, step, finish))


_counter = iter(range(1 << 62))


def _finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) < double('Infinity'))"


def _step_sql(lam: str, su1: str, cu1: str, su2: str, cu2: str) -> dict[str, str]:
    """SQL for sin and cos of sigma, sigma, sin(alpha) and cos2(alpha) of one step."""
    ss = (
        f"sqrt(pow({cu2} * sin({lam}), 2) + "
        f"pow({cu1} * {su2} - {su1} * {cu2} * cos({lam}), 2))"
    )
    cs = f"({su1} * {su2} + {cu1} * {cu2} * cos({lam}))"
    # Coincident points: sin(sigma) = 0 leaves sin(alpha) at 0.
    sa = f"coalesce(try_divide({cu1} * {cu2} * sin({lam}), {ss}), 0D)"
    return {"ss": ss, "cs": cs, "sg": f"atan2({ss}, {cs})", "sa": sa, "ca": f"(1D - pow({sa}, 2))"}


def with_geodesic_km(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "distance",
    iterations: int = 10,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Add column ``out``: the same ellipsoidal distance as :func:`geodesic_km`,
    as a short chain of projections that compiles to generated code.

    ``lat1`` .. ``lon2`` are column names (nested fields allowed, such as
    ``"site.lat"``). Each Vincenty step is one projection reading the previous
    step's longitude difference; the terms a step uses several times are
    shared by Spark's common-subexpression elimination. ``iterations`` steps
    are run; the result is NULL when the last one still moved the longitude
    difference by more than ``tolerance`` radians (nearly antipodal points),
    when an input is not finite, or when a latitude lies beyond plus or
    minus 90 degrees.
    """
    p = f"_geo{next(_counter)}_"
    keep = df.columns

    def stage(frame: DataFrame, **exprs: str) -> DataFrame:
        return frame.selectExpr("*", *[f"{e} AS {p}{n}" for n, e in exprs.items()])

    b = repr(WGS84_B_KM)
    f = repr(WGS84_F)
    x1, y1, x2, y2 = (f"CAST({c} AS DOUBLE)" for c in (lat1, lon1, lat2, lon2))
    ok = " AND ".join(
        [_finite_sql(x) for x in (x1, y1, x2, y2)] + [f"abs({x1}) <= 90", f"abs({x2}) <= 90"]
    )
    s = stage(
        df,
        ok=ok,
        dl=f"radians({y2} - {y1})",
        tu1=f"(1D - {f}) * tan(radians({x1}))",
        tu2=f"(1D - {f}) * tan(radians({x2}))",
    )
    s = stage(
        s,
        big_l=f"atan2(sin({p}dl), cos({p}dl))",
        cu1=f"1D / sqrt(1D + {p}tu1 * {p}tu1)",
        cu2=f"1D / sqrt(1D + {p}tu2 * {p}tu2)",
    )
    s = stage(s, su1=f"{p}tu1 * {p}cu1", su2=f"{p}tu2 * {p}cu2", lam0=f"{p}big_l")
    u = (f"{p}su1", f"{p}cu1", f"{p}su2", f"{p}cu2")
    for i in range(1, iterations + 1):
        t = _step_sql(f"{p}lam{i - 1}", *u)
        s = stage(s, **{f"{k}{i}": v for k, v in t.items()})
        ss, cs, sg, sa, ca = (f"{p}{k}{i}" for k in ("ss", "cs", "sg", "sa", "ca"))
        # Lines along the equator: cos2(alpha) = 0 leaves cos(2 sigma_m) at 0.
        cm = f"coalesce({cs} - try_divide(2D * {p}su1 * {p}su2, {ca}), 0D)"
        cc = f"({f} / 16D * {ca} * (4D + {f} * (4D - 3D * {ca})))"
        moved = (
            f"{p}big_l + (1D - {cc}) * {f} * {sa} * "
            f"({sg} + {cc} * {ss} * ({cm} + {cc} * {cs} * (2D * pow({cm}, 2) - 1D)))"
        )
        s = stage(s, **{f"lam{i}": moved, f"cm{i}": cm})
    n = iterations
    s = stage(s, u2=f"{p}ca{n} * {(WGS84_A_KM**2 - WGS84_B_KM**2) / WGS84_B_KM**2!r}")
    u2 = f"{p}u2"
    s = stage(
        s,
        big_a=f"1D + {u2} / 16384D * (4096D + {u2} * (-768D + {u2} * (320D - 175D * {u2})))",
        big_b=f"{u2} / 1024D * (256D + {u2} * (-128D + {u2} * (74D - 47D * {u2})))",
    )
    bb, cm, ss, cs = f"{p}big_b", f"{p}cm{n}", f"{p}ss{n}", f"{p}cs{n}"
    d_sigma = (
        f"{bb} * {ss} * ({cm} + {bb} / 4D * ({cs} * (2D * pow({cm}, 2) - 1D) - "
        f"{bb} / 6D * {cm} * (4D * pow({ss}, 2) - 3D) * (4D * pow({cm}, 2) - 3D)))"
    )
    settled = f"abs({p}lam{n} - {p}lam{n - 1}) <= {tolerance!r}"
    distance = f"CASE WHEN {p}ok AND {settled} THEN {b} * {p}big_a * ({p}sg{n} - {d_sigma}) END"
    # The distance leaves through a one-element generator (one output row per
    # input row). A later filter on it cannot be pushed below a generator, so
    # the optimizer never substitutes the step expressions into a predicate,
    # which would copy each step's expression many times over.
    return s.selectExpr(*[f"`{k}`" for k in keep], f"explode(array({distance})) AS `{out}`")
