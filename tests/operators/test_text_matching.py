import random
from collections import defaultdict

from caremart.operators.containment import containment_pairs
from caremart.operators.frames import literal_table
from caremart.operators.name_matching import match_shortened_names
from tests.support import to_multiset


def test_containment_pairs_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aañ%_ ", k=rng.randint(0, 60))) for _ in range(60)]
    fragments = [text[rng.randint(0, 9) : rng.randint(0, 60)] for text in texts * 3]
    fragments += [fragment + "x" for fragment in fragments[:30]]
    pairs_df = containment_pairs(
        literal_table(spark, zip([*fragments, "", None]), "fragment string"),
        "fragment",
        literal_table(spark, zip([*texts, *texts, None]), "text string"),
        "text",
    )
    assert to_multiset(pairs_df) == to_multiset(
        {(f, text) for f in fragments for text in texts if f and f in text}
    )


def test_name_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)

    def generate_names(count, max_word_length):
        def generate_word():
            return "".join(rng.choices("ABÑ", k=rng.randint(1, max_word_length)))

        return sorted(
            {
                " ".join(generate_word() for _ in range(rng.randint(1, 5)))
                for _ in range(count)
            }
        )

    registry = [
        (name, person_id, rng.randint(1, 3))
        for person_id, name in enumerate(generate_names(80, 5))
    ]
    typed_names = generate_names(300, 4)
    expected_matches = defaultdict(list)
    for typed_name in typed_names:
        first_name, *other_names = typed_name.split()
        family_names = {1: other_names, 2: other_names, 3: other_names[1:2]}.get(
            len(other_names), []
        )
        for name, *candidate in registry:
            if any(word in name.partition(first_name)[2] for word in family_names):
                expected_matches[typed_name].append(candidate)

    matches_df = match_shortened_names(
        literal_table(spark, zip(typed_names), "typed_name string"),
        literal_table(spark, registry, "name string, first_id int, bearers int"),
    )
    assert 0 < len(expected_matches) < len(typed_names)
    assert to_multiset(matches_df) == to_multiset(
        (name, min(candidates)[0], sum(person_count for _, person_count in candidates))
        for name, candidates in expected_matches.items()
    )
