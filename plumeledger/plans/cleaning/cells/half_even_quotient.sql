-- The integer nearest to n / d for a pair [n, d] of integers, halves to even.
[
    sign(pair[1]) * sign(pair[2]) * (
        (2 * abs(pair[1]) + abs(pair[2])) // nullif(2 * abs(pair[2]), 0)
        - (2 * abs(pair[1]) % nullif(4 * abs(pair[2]), 0) = abs(pair[2]))::INTEGER
    )
    FOR pair IN [$cell::HUGEINT[]]
][1]
