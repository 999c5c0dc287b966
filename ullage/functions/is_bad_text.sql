(NOT ${is_missing(${argument})} AND ${number(${argument})} IS NULL)
