"""A plain NumPy Vincenty inverse solution, used as the brute-force reference."""

from __future__ import annotations

import numpy as np

A = 6378.137
F = 1 / 298.257223563
B = A * (1 - F)


def vincenty_km(lat1, lon1, lat2, lon2, iterations: int = 200, tol: float = 1e-12):
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype=float) for x in (lat1, lon1, lat2, lon2))
    big_l = np.radians(lon2 - lon1)
    big_l = np.arctan2(np.sin(big_l), np.cos(big_l))
    u1 = np.arctan((1 - F) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - F) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    for _ in range(iterations):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sg = np.arctan2(ss, cs)
        with np.errstate(divide="ignore", invalid="ignore"):
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1, ss))
            ca = 1 - sa**2
            cm = np.where(ca == 0, 0.0, cs - 2 * su1 * su2 / np.where(ca == 0, 1, ca))
        c = F / 16 * ca * (4 + F * (4 - 3 * ca))
        new = big_l + (1 - c) * F * sa * (sg + c * ss * (cm + c * cs * (-1 + 2 * cm**2)))
        done = np.abs(new - lam) <= tol
        lam = new
        if np.all(done):
            break
    u2_ = ca * (A**2 - B**2) / B**2
    big_a = 1 + u2_ / 16384 * (4096 + u2_ * (-768 + u2_ * (320 - 175 * u2_)))
    big_b = u2_ / 1024 * (256 + u2_ * (-128 + u2_ * (74 - 47 * u2_)))
    ds = big_b * ss * (cm + big_b / 4 * (cs * (-1 + 2 * cm**2) - big_b / 6 * cm * (-3 + 4 * ss**2) * (-3 + 4 * cm**2)))
    return B * big_a * (sg - ds)
