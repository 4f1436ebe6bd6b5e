WITH {incoming}
SELECT * FROM incoming
