SELECT * EXCLUDE (note) FROM dispensations WHERE status IS NULL OR status NOT IN ('CA', 'AN')
