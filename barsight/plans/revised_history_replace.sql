WITH {incoming}, {revised}
SELECT * FROM incoming WHERE ticker IN (SELECT ticker FROM revised)
