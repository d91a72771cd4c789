-- uses: articles_base
, ml AS (
    SELECT url, published_at, coalesce(source_system, 'Unknown') AS source_system, coalesce(country, 'Unknown') AS country,
        coalesce(title, '') AS title, coalesce(description, '') AS description
    FROM clean WHERE published_at IS NOT NULL
), labelled AS (
    SELECT url, published_at, source_system, title || title || ' ' || description AS text,
        CASE WHEN greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) <= 0 THEN 'general' WHEN (CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'geopolitics' WHEN (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'technology' WHEN (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'weather' WHEN (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'business' WHEN (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'health' WHEN (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'sports' WHEN (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER)) = greatest((CAST(contains(lower(title || ' ' || description), 'war') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'election') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'government') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'minister') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'border') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'ai') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'technology') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'software') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'data') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'app') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'cyber') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'chip') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'robot') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'weather') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'rain') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'storm') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'flood') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'climate') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'temperature') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'forecast') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'market') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'stock') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'economy') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'finance') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'bank') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'inflation') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'business') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'trade') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'health') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'doctor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'covid') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'vaccine') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'disease') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'hospital') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'cricket') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'football') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'match') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'team') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'player') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'tournament') AS INTEGER)), (CAST(contains(lower(title || ' ' || description), 'movie') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'film') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'music') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'actor') AS INTEGER) + CAST(contains(lower(title || ' ' || description), 'celebrity') AS INTEGER))) THEN 'entertainment' END AS category,
        CASE WHEN greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) <= 0 THEN 'Unknown' WHEN (CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Pakistan' WHEN (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'India' WHEN (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'United States' WHEN (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'United Kingdom' WHEN (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'China' WHEN (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Russia' WHEN (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Ukraine' WHEN (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Iran' WHEN (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Israel' WHEN (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER)) = greatest((CAST(contains(lower(title || title || ' ' || description), 'pakistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pakistani') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'islamabad') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'lahore') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'karachi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'peshawar') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'quetta') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'punjab') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'sindh') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kpk') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'balochistan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pti') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'pml-n') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ppp') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'imran khan') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'shehbaz') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bilawal') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'india') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'indian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'delhi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'mumbai') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'modi') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'bjp') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united states') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'america') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'american') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'washington') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'trump') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'biden') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'united kingdom') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'britain') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'british') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'london') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'china') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'chinese') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'beijing') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'russia') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'russian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'moscow') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'ukraine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'ukrainian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'kyiv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'iran') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'iranian') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tehran') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'israel') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'israeli') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'tel aviv') AS INTEGER)), (CAST(contains(lower(title || title || ' ' || description), 'gaza') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'hamas') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestine') AS INTEGER) + CAST(contains(lower(title || title || ' ' || description), 'palestinian') AS INTEGER))) THEN 'Gaza' END AS inferred_country, country
    FROM ml
)
, lab AS (SELECT published_at, category FROM labelled),
wk AS (SELECT CAST(date_trunc('week', CAST(published_at AS DATE)) + INTERVAL 6 DAY AS DATE) AS week_end, category FROM lab),
span AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM wk),
cats AS (SELECT unnest(['geopolitics', 'technology', 'weather', 'business', 'health', 'sports', 'entertainment', 'general'])AS category),
totals AS (SELECT span.week_end, count(wk.week_end) AS total FROM span LEFT JOIN wk USING (week_end) GROUP BY span.week_end),
counts AS (SELECT week_end, category, count(*) AS n FROM wk GROUP BY ALL),
cells AS (
    SELECT t.week_end, c.category, coalesce(n.n, 0) AS articles,
        CASE WHEN t.total > 0 THEN coalesce(n.n, 0) / t.total END AS share
    FROM totals t CROSS JOIN cats c LEFT JOIN counts n ON n.week_end = t.week_end AND n.category = c.category
)
SELECT week_end, category, articles, share, share - lag(share) OVER (PARTITION BY category ORDER BY week_end) AS change FROM cells
