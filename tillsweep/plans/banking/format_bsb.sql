SELECT *, bsb[:3] || '-' || bsb[4:6] AS bsb_text FROM merchants
