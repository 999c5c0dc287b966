(${argument} IS NULL OR lower(trim(${argument}, ' ')) IN ('', 'nan'))
