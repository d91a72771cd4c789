-- uses: articles_base
SELECT url, published_at FROM clean WHERE published_at >= TIMESTAMP '2026-04-01 00:00:00' AND published_at < TIMESTAMP '2026-05-01 00:00:00'
