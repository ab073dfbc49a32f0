SELECT * FROM line_text
