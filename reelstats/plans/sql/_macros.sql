-- Shared DuckDB macros used by the reference SQL of the analyses.
CREATE OR REPLACE MACRO genre_list(g) AS
  CASE WHEN g IS NULL OR rtrim(g, '|') = '' THEN ['(no genres listed)'] ELSE string_split(rtrim(g, '|'), '|') END;
CREATE OR REPLACE MACRO genre_set(g) AS list_distinct(list_filter(genre_list(g), lambda x: x <> ''));
CREATE OR REPLACE MACRO release_year(t) AS
  COALESCE(TRY_CAST(NULLIF(regexp_extract(t, '\(([0-9]{4})\)[^(]*$', 1), '') AS INTEGER), 0);
CREATE OR REPLACE MACRO utc_day(ts) AS DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER);
CREATE OR REPLACE MACRO valid_row(r, ts) AS
  r IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts >= 788918400 AND ts < 1483228800;
CREATE OR REPLACE MACRO grid_ok(r) AS COALESCE(r IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false);
CREATE OR REPLACE MACRO csv_field(x) AS
  CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END;
