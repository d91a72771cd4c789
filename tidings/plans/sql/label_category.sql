-- uses: articles_base
SELECT url, CASE WHEN greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) <= 0 THEN 'general' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'geopolitics' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'technology' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'weather' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'business' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'health' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'sports' WHEN (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER)) = greatest((CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'war') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'election') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'government') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'china') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'russia') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaza') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ukraine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'minister') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'border') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'technology') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'data') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'app') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cyber') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'chip') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'robot') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'weather') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rain') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'storm') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'flood') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'temperature') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'forecast') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'market') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stock') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'economy') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'finance') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bank') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'inflation') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'business') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trade') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'doctor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'covid') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaccine') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'disease') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cricket') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'football') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'match') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'team') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'player') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tournament') AS INTEGER)), (CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'movie') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'actor') AS INTEGER) + CAST(contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'celebrity') AS INTEGER))) THEN 'entertainment' END AS category FROM clean
