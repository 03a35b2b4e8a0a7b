"""Small invented panels with values worked out by hand from the formulas."""

# Four geographies over four weeks; Ash and Birch are exactly parallel.
F2 = {
    "Ash": [10, 20, 15, 25],
    "Birch": [30, 40, 35, 45],
    "Cedar": [12, 18, 20, 50],
    "West Ash": [50, 10, 60, 20],
}

# F2 plus two more geographies, for groups of three.
F4 = dict(F2, Dune=[5, 9, 4, 11], Elm=[22, 31, 27, 19])


def long_rows(series: dict, weeks=(1, 2, 3, 4), key=None):
    rows = []
    for g, vals in series.items():
        for w, v in zip(weeks, vals):
            row = (w, g, None if v is None else float(v))
            rows.append(row if key is None else (key, *row))
    return rows


def panel_df(spark, series: dict, weeks=(1, 2, 3, 4), key=None, drop=()):
    rows = [r for r in long_rows(series, weeks, key) if (r[-3], r[-2]) not in drop]
    if key is None:
        return spark.createDataFrame(rows, "time bigint, geography string, value double")
    return spark.createDataFrame(rows, "account_id bigint, time bigint, geography string, value double")
