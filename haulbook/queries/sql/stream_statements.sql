-- uses: statements
SELECT * FROM statements
