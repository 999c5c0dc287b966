CASE WHEN regexp_full_match(trim(${argument}, ' '),
                            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(${argument} AS DOUBLE))
     THEN TRY_CAST(${argument} AS DOUBLE) END
