SELECT * FROM swimmers WHERE age BETWEEN 12 AND 14
