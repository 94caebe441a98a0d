select track_id, energy / nullif(valence, 0) as energy_valence_ratio,
       danceability * energy as danceability_energy_product,
       case when tempo >= 150 then 'very_fast' when tempo >= 120 then 'fast'
            when tempo >= 90 then 'moderate' when tempo > 0 then 'slow' end as tempo_category
from audio_features
