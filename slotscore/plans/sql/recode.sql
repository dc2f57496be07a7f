CASE option
  WHEN 'Missing item(s)' THEN 'It wasn''t what I ordered (missing items[s])'
  WHEN 'It wasn''t what I ordered' THEN 'It wasn''t what I ordered (missing items[s])'
  WHEN 'Great experience' THEN 'Exactly as I ordered (great experience)'
  WHEN 'Exactly as I ordered' THEN 'Exactly as I ordered (great experience)'
  WHEN 'Food quality' THEN 'Food & Ingredients quality'
  WHEN 'Ingredient''s quality' THEN 'Food & Ingredients quality'
  WHEN 'Put all ingredients' THEN 'Food & Ingredients quality'
  ELSE option
END
