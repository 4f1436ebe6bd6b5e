WITH {incoming}, {revised}
SELECT ticker, ts, stored_close, incoming_close, close_ratio FROM revised
