"""A small synthetic market dataset with known structure for the models to recover, plus edge-case rows.

Returns are driven by market and sector factors, and stocks differ in volatility and trading volume. The first
ten form a Markov chain in which only neighbours are directly dependent, and some others have identical returns
up to scale.
"""

from pathlib import Path

import numpy as np

from tests.builders import ago, make_bar, make_stock, write_tables

SECTORS = ("Metals", "metals", "Lending", None)


def write_synthetic_market(output_dir: Path, num_stocks: int = 56) -> str:
    rng = np.random.default_rng(7)
    days = [day for day in map(ago, range(499, -1, -1)) if day.isoweekday() <= 5]
    sector_indices = [0 if n < 10 else n % len(SECTORS) for n in range(num_stocks)]
    market_factor, *sector_factors = rng.standard_normal((1 + len(SECTORS), len(days)))
    residuals = rng.standard_normal((num_stocks, len(days)))
    for n in range(1, 10):
        residuals[n] = 0.75 * residuals[n - 1] + 0.66 * residuals[n]
    residuals[[16, 20]] = residuals[12]
    price_rows = []
    for n, sector in enumerate(sector_indices):
        volatility = 0 if n == num_stocks - 1 else (0.004, 0.01, 0.02)[n % 3]
        closes = 100 * np.cumprod(
            1
            + volatility
            * (0.4 * market_factor + 0.6 * sector_factors[sector] + residuals[n])
        )
        closes[-90:] /= 5 if n == 30 else 1
        latent_log_volume = np.convolve(
            rng.normal(0, 0.3, len(days)), 0.8 ** np.arange(20)
        )[: len(days)]
        volumes = np.exp(10 + n % 5 + latent_log_volume + rng.normal(0, 0.4, len(days)))
        rows = [
            make_bar(day, round(c, 4), n, volume=int(v))
            for day, c, v in zip(days, closes, volumes, strict=True)
        ]
        for edge_case in ({"close": 0}, {"close": -3}, {"volume": None}, {"volume": 0}):
            rows[rng.integers(len(rows))] |= edge_case
        price_rows += [
            row for row in rows[-60 if n == 31 else 0 :] if rng.random() > 0.01
        ]
    stock_rows = [
        make_stock(n, f"T{n * 37 % num_stocks:02d}", sector=SECTORS[sector])
        for n, sector in enumerate(sector_indices)
    ]
    return write_tables(output_dir, dim_stock=stock_rows, fact_prices=price_rows)
