"""Signals of single ingredients and of ingredients taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilkit.operators import ingredients
from vigilkit.sources.tables import read_reports


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR of every ingredient and event; combination products count toward each of their ingredients."""
    return ingredients.ingredient_contingency(read_reports(spark, data_dir))


def ingredient_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an event is reported more often with two ingredients than either one explains."""
    return ingredients.interactions(read_reports(spark, data_dir))


_PARTS = """
cells AS (SELECT drug_name, adverse_event, count(*) AS cell FROM case_reports GROUP BY ALL),
pieces AS (SELECT drug_name, trim(unnest(string_split(split_part(drug_name, ',', 1), ' / '))) AS piece
           FROM (SELECT DISTINCT drug_name FROM cells)),
names AS (SELECT DISTINCT drug_name, trim(regexp_replace(piece, '(^| +)[0-9]+([.][0-9]+)? *mg$', '')) AS name FROM pieces),
parts AS (SELECT name, adverse_event, cell, drug_name FROM cells JOIN names USING (drug_name) WHERE name <> ''),
single AS (SELECT name, adverse_event, sum(cell) AS k FROM parts GROUP BY ALL),
of_name AS (SELECT name, sum(cell) AS n FROM parts GROUP BY ALL),
of_event AS (SELECT adverse_event, sum(cell) AS n FROM cells GROUP BY ALL),
total AS (SELECT count(*) AS n FROM case_reports)
"""

INGREDIENT_PAIRS_SQL = f"""
WITH {_PARTS},
t AS (SELECT s.name AS ingredient, s.adverse_event, s.k::BIGINT AS a, (i.n - s.k)::BIGINT AS b, (e.n - s.k)::BIGINT AS c,
        (total.n - i.n - e.n + s.k)::BIGINT AS d
      FROM single s JOIN of_name i USING (name) JOIN of_event e USING (adverse_event), total)
SELECT *, CASE WHEN c > 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS prr FROM t
"""

INGREDIENT_INTERACTIONS_SQL = f"""
WITH {_PARTS},
pairs AS (SELECT x.name AS one, y.name AS two, x.adverse_event AS event, x.cell FROM parts x JOIN names y
          ON x.drug_name = y.drug_name AND x.name < y.name),
seen AS (SELECT one, two, event, sum(cell) AS observed FROM pairs GROUP BY ALL),
known AS (SELECT one, two, sum(cell) AS together FROM pairs GROUP BY ALL),
counts AS (SELECT one, two, event, together, observed, a.k - observed AS ka, na.n - together AS ra, b.k - observed AS kb,
             nb.n - together AS rb, e.n - a.k - b.k + observed AS k0, total.n - na.n - nb.n + together AS r0
           FROM seen JOIN known USING (one, two) JOIN single a ON a.name = one AND a.adverse_event = event
             JOIN single b ON b.name = two AND b.adverse_event = event JOIN of_name na ON na.name = one
             JOIN of_name nb ON nb.name = two JOIN of_event e ON e.adverse_event = event, total),
odds AS (SELECT *, CASE WHEN ra > ka AND rb > kb AND r0 > k0 THEN k0::DOUBLE / (r0 - k0) END AS o,
           ka::DOUBLE / nullif(ra - ka, 0) AS oa, kb::DOUBLE / nullif(rb - kb, 0) AS ob FROM counts),
x AS (SELECT *, CASE WHEN o IS NOT NULL THEN together * (1 - 1 / (greatest(o, oa) + greatest(o, ob) - o + 1)) END AS expected
      FROM odds)
SELECT one AS ingredient_a, two AS ingredient_b, event AS adverse_event, together::BIGINT AS together,
  observed::BIGINT AS observed, expected, log2((observed + 0.5) / (expected + 0.5)) AS omega
FROM x
"""
